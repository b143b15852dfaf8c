"""Test SimHash clusters against an all-pairs comparison of reference fingerprints computed bit by bit."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    assert_clashing_columns_survive,
    create_documents_df,
    edge_case_texts,
    generate_text,
    min_reachable_ids,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from wardlens.llm.simhash import (
    Pivots,
    drop_near_duplicates,
    find_fingerprint_edges,
    cluster_by_simhash,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(18), edge_case_texts()
    for _ in range(10):
        words = generate_text(rng, 400).split(" ")
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edited"
    texts += [texts[-1]] * 40 + ["two\nwords"]
    return [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *[(999, "the same row twice")] * 2,
        (None, "one"),
    ]


def test_pivot_distances_lower_bound_hamming_distance_and_prune_unrelated_pairs():
    fingerprints = np.random.default_rng(19).integers(0, 2**64, 300, np.uint64)
    pivot_distances = Pivots.for_distance(3).distance_table(fingerprints)
    lower_bound = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    assert (
        lower_bound <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    ).all() and (lower_bound <= 3).sum() == len(fingerprints)


@pytest.mark.parametrize("max_distance", [1, 3, 5])
def test_fingerprint_components_match_brute_force_with_skewed_buckets(
    spark, as_if_large, max_distance
):
    rng = random.Random(20)

    def flip_bits(bits, count, bit_width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    base_fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(200)]]
    borderline = [
        flip_bits(base, max_distance + extra)
        for base in base_fingerprints
        for extra in (0, 1)
    ]
    fingerprints = sorted(
        {
            *base_fingerprints,
            *borderline,
            *[
                flip_bits(base_fingerprints[2], 2 * max_distance, bit_width=20)
                for _ in range(150)
            ],
        }
    )
    nodes_df = spark.createDataFrame(
        [(signed(fingerprint),) for fingerprint in fingerprints], "node long"
    )
    edges = {
        frozenset(edge)
        for edge in find_fingerprint_edges(
            nodes_df, max_distance, block_rows=16
        ).collect()
    }

    actual = min_reachable_ids(
        fingerprints,
        lambda a, b: {signed(fingerprints[a]), signed(fingerprints[b])} in edges,
    )
    assert actual == min_reachable_ids(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_clusters_match_brute_force_and_dedup_keeps_one_row_per_cluster(
    spark, as_if_large, rows
):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    cluster_ids = min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert len(set(cluster_ids)) < len(set(fingerprints))
    docs = with_clashing_columns(create_documents_df(spark, rows), "fingerprint")
    assert_same_rows(
        cluster_by_simhash(docs), zip(ids, map(signed, fingerprints), cluster_ids)
    )

    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(row[:2] for row in deduplicated) == [
        (cluster_id, dict(rows)[cluster_id]) for cluster_id in sorted(set(cluster_ids))
    ]
    assert_clashing_columns_survive(deduplicated)


def test_empty_input_and_null_ids(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []
    null_id_rows = [(None, "a"), (None, "b")]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, null_id_rows * 2)), null_id_rows
    )
