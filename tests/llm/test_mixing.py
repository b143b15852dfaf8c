"""Test token budgets against hand-computed values, and sampling against a sequential scan of each leaf's epochs."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_clashing_columns_survive,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from wardlens.llm.mixing import MixConfig, compute_leaf_budgets, mix_sources

DOCUMENT_SCHEMA = "doc_id long, text string, domain string, lang string, source string"
UNIFORM_MIX = MixConfig({"domain": {}, "lang": {}, "source": {}}, total_tokens=800)


def collect_budgets(spark, tokens, config):
    rows = [(path.split("/"), count) for path, count in tokens.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, tokens long")
    return {
        "/".join(row.path): row.budget
        for row in compute_leaf_budgets(leaves_df, config).collect()
    }


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        ((999, 999, 999, 999), (100, 100, 200, 400)),
        (
            (20, 999, 999, 999),
            (20, 180, 200, 400),
        ),  # The shortfall is reallocated to the sibling source,
        ((20, 30, 999, 999), (20, 30, 350, 400)),  # then to the other language,
        ((20, 30, 50, 999), (20, 30, 50, 700)),  # and only then to the other domain.
        ((20, 30, 50, 60), (20, 30, 50, 60)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    paths = ("web/en/a", "web/en/b", "web/de/a", "books/en/c")
    assert collect_budgets(spark, dict(zip(paths, tokens)), UNIFORM_MIX) == dict(
        zip(paths, expected)
    )


def test_budgets_respect_weights_overrides_and_max_epochs(spark):
    weights = {
        "domain": {"web": 3, "spam": 0},
        "lang": {"en": 4, "books/en": 1},
        "source": {},
    }
    tokens = {
        "web/en/a": 500,
        "web/de/a": 40,
        "books/en/b": 100,
        "books/de/b": 100,
        "spam/en/c": 860,
    }
    expected = {"web/en/a": 500, "web/de/a": 100, "books/en/b": 100, "books/de/b": 100}
    assert (
        collect_budgets(
            spark, tokens, MixConfig(weights, corpus_share=0.5, max_epochs=2.5)
        )
        == expected
    )


def test_each_leaf_fills_token_budget_in_epoch_and_shuffle_order(spark, as_if_large):
    rng = random.Random(14)
    paths = ["web/en/hot"] * 12 + ["web/en/a", "web/de/a", "books/en/b", "books/fr/b"]
    rows = [
        (n, "word " * rng.randrange(40), *rng.choice(paths).split("/"))
        for n in range(600)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    config = replace(UNIFORM_MIX, total_tokens=None, corpus_share=0.7, max_epochs=3)
    samples_by_leaf = defaultdict(list)
    for row in mix_sources(docs, replace(config, corpus_share=3)).collect():
        samples_by_leaf["/".join(row[2:5])].append(row)
    assert sum(map(len, samples_by_leaf.values())) == 3 * len(rows)

    expected = []
    tokens = {
        path: sum(row.n_tokens for row in samples) // 3
        for path, samples in samples_by_leaf.items()
    }
    for path, budget in collect_budgets(spark, tokens, config).items():
        for row in sorted(
            samples_by_leaf[path], key=lambda row: (row.epoch, row.shuffle_key)
        ):
            expected += [row] * (budget > 0)
            budget -= row.n_tokens
    assert {row.epoch for row in expected} == {0, 1, 2}
    assert_same_rows(mix_sources(docs.repartition(5), config), expected)
    assert {
        row.doc_id for row in mix_sources(docs, replace(config, seed=1)).collect()
    } != {r.doc_id for r in expected}


def test_handles_edge_case_rows_without_python_udfs(spark):
    rows = [(n, text, "web", None, "a") for n, text in enumerate(edge_case_texts())] + [
        (None, None, None, None, None)
    ] * 2
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "epoch", "whole", "rest"
    )
    mixed_df = mix_sources(docs, replace(UNIFORM_MIX, total_tokens=None))
    expected = [
        (doc_id, len((text or "").encode().split()) + 1, 0) for doc_id, text, *_ in rows
    ]
    assert_same_rows(mixed_df.select("doc_id", "n_tokens", "epoch"), expected)
    assert_clashing_columns_survive(mixed_df.collect())
    assert not re.search(
        "Python|Arrow|Pandas|ShuffleQueryStage",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_custom_token_counts_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(n, "word", "web", "en", "a") for n in range(10)], DOCUMENT_SCHEMA
    )
    assert mix_sources(docs, UNIFORM_MIX, tokens=lit(300)).count() == 3
    assert mix_sources(docs.where("false"), UNIFORM_MIX).collect() == []


@pytest.mark.parametrize(
    "weights", [{}, {"lang": {"en": -1}}, {"lang": {"en": float("nan")}}]
)
def test_rejects_invalid_mix_config(weights):
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(weights)
