"""Test quality rules against brute force, and the isolation forest on synthetic held-out low-quality text."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from wardlens.llm.isolation_forest import IsolationForest
from wardlens.llm.quality import (
    assess_quality,
    find_best_threshold,
    with_rule_statistics,
    compute_text_statistics,
)

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "\n"),
    lambda text: text + "\nMenu" * 40,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from([*"ab#|é😀 \n\r\t\x0b\x1c ", "a b ", "a a a "]), max_size=60
    ).map("".join)
)
def test_text_statistics_match_brute_force(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    assert compute_text_statistics(text.encode())[:5] == (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(word_pattern, line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(
            {
                n + offset
                for n, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for offset in range(3)
            }
        ),
    )


def test_fixed_rule_thresholds(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    docs = create_documents_df(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)]
        ),
    )
    assert [row.base_failed for row in with_rule_statistics(docs).collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_isolation_forest_scores_outliers_higher():
    samples = np.random.default_rng(9).normal(size=(2000, 3))
    centre_score, edge_score, outlier_score = IsolationForest.fit(samples).scores(
        np.array([[0, 0, 0], [2.5, -2.5, 2.5], [50, 50, 50]])
    )
    assert centre_score < 0.45 and 0.6 < edge_score < outlier_score < 1


@pytest.mark.parametrize(
    ("scored", "threshold"),
    [
        ([(0.4, 1), (0.6, 1), (0.8, 0), (0.9, 0)], 0.7),
        ([(0.4, 1), (0.5, 0), (0.6, 1), (0.6, 1)], 1.0),
        ([], 1.0),
    ],
)
def test_best_threshold_is_midpoint_between_classes(spark, scored, threshold):
    assert find_best_threshold(
        spark.createDataFrame(scored, "anomaly_score double, label int")
    ) == pytest.approx(threshold)


def test_rejects_corrupted_and_keeps_clean_held_out_documents(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randint(100, 400)) for _ in range(700)]
    is_clean = [n % 7 != 0 for n in range(len(texts))]
    rows = [
        (n, text if is_clean[n] else rng.choice(TEXT_CORRUPTIONS)(text))
        for n, text in enumerate(texts)
    ]
    edge_cases = [*enumerate(edge_case_texts(), start=1000), (None, texts[1]), rows[1]]
    labels = [
        *[(n, int(is_clean[n])) for n in range(350)],
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (5000, 0),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows + edge_cases), "n_words", "kept", "label"
    )
    results = assess_quality(
        docs, with_clashing_columns(create_labels_df(spark, labels), "label")
    ).collect()

    assert len(results) == len(rows + edge_cases)
    is_kept = {row.doc_id: row.kept for row in results}
    assert np.mean([is_kept[n] for n in range(350, 700) if is_clean[n]]) > 0.97
    assert np.mean([is_kept[n] for n in range(350, 700) if not is_clean[n]]) < 0.1
    assert [is_kept[doc_id] for doc_id, _ in edge_cases] == [False] * 7 + [True] * 3
    assert len({row[1:] for row in results if row.doc_id in (1, None)}) == 1


@pytest.mark.parametrize("known", [[], [(0, 1)], [(0, 1), (1, 1)]])
def test_falls_back_to_fixed_rules_with_insufficient_labels(spark, known):
    texts = [generate_text(random.Random(seed), 80) for seed in range(2)]
    docs = create_documents_df(
        spark, enumerate([*texts, TEXT_CORRUPTIONS[1](texts[0]), "short"])
    )
    assert [
        row.kept
        for row in sorted(
            assess_quality(docs, create_labels_df(spark, known)).collect()
        )
    ] == [True] * 3 + [False]


def test_empty_input(spark):
    assert (
        assess_quality(
            create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
