"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from tests.llm.corpus import (
    assert_clashing_columns_survive,
    create_documents_df,
    edge_case_texts,
    with_clashing_columns,
    words,
)
from wardlens.llm.substrings import remove_duplicate_substrings


def split(text):
    return (text or "").encode().split()


def brute_force_dedup(rows, width):
    def enumerate_ngrams(text):
        return enumerate(zip(*[split(text)[offset:] for offset in range(width)]))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(split(text)), len(removed_indices), [
            word for n, word in enumerate(split(text)) if n not in removed_indices
        ]


def assert_matches_brute_force(results, rows, width):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in results
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, width), key=repr)


def test_duplicate_passages_at_every_offset_and_near_minimum_length(spark):
    rng, texts = random.Random(4), []
    for length in (12, 13, 14, 60):
        for offset in range(7):
            passage = words(rng, length)
            texts += [
                [f"a{n}" for n in range(offset)] + passage + ["x"],
                ["b"] * rng.randrange(9) + passage,
            ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    results = remove_duplicate_substrings(
        create_documents_df(spark, rows), shard_bytes=300
    ).collect()
    assert_matches_brute_force(results, rows, 13)

    duplicate_spans = [(row.doc_id, span) for row in results for span in row.repeats]
    assert (
        sorted(span.end - span.start for _, span in duplicate_spans)
        == [13] * 7 + [14] * 7 + [60] * 7
    )
    for doc_id, (start, end, source_id, source_start) in duplicate_spans:
        assert (
            source_id == doc_id - 1
            and texts[doc_id][start:end]
            == texts[source_id][source_start:][: end - start]
        )


@pytest.mark.parametrize(
    ("width", "vocabulary"),
    [(13, "ab"), (4, "abcdef"), (1, "abcdefghijklmnopqrstuvwxyz")],
)
def test_high_frequency_anchors_in_different_contexts_match_brute_force(
    spark, as_if_large, width, vocabulary
):
    rng = random.Random(5)
    rows = [
        (n - 50, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for n in rng.sample(range(200), 200)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            create_documents_df(spark, rows), width, shard_bytes=200
        ).collect(),
        rows,
        width,
    )


def test_edge_case_rows(spark):
    shared_passage, single_doc_passage = (
        " ".join(words(random.Random(seed), 20)) for seed in (6, 7)
    )
    rows = [
        *enumerate(edge_case_texts() * 2),
        (50, f"{single_doc_passage} {single_doc_passage}"),
        (50, f"{single_doc_passage} {single_doc_passage}"),
        (None, shared_passage),
        (None, shared_passage),
    ]
    rows += [
        (60, shared_passage),
        (61, f"keep\tthis {shared_passage.replace(' ', chr(10))}\n\nand  this"),
        (62, shared_passage.upper()),
    ]
    rows += [
        (70, "again " * 5000),
        (71, "again " * 12),
        (2**62, "again " * 300),
        (2**62 + 1, "again " * 13),
    ]
    results = remove_duplicate_substrings(
        with_clashing_columns(create_documents_df(spark, rows), "n_words")
    ).collect()
    assert_matches_brute_force(results, rows, 13)
    assert_clashing_columns_survive(results)
    texts = {row.doc_id: row.text for row in results}
    assert [texts[n] for n in range(len(edge_case_texts()))] == edge_case_texts()
    assert texts[61] == "keep\tthis and  this"


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_inputs_with_no_ngrams(spark, rows):
    assert_matches_brute_force(
        remove_duplicate_substrings(create_documents_df(spark, rows)).collect(),
        rows,
        13,
    )


def test_three_passes_reuse_one_text_shuffle(spark, sample_dir):
    deduplicated_df = remove_duplicate_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).select("n_removed")
    deduplicated_df.collect()
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
