"""Test embedding clusters against all-pairs cosine similarity in double precision."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import min_reachable_ids, with_clashing_columns
from tests.support.compare import assert_same_rows
from wardlens.llm.embedding_dedup import (
    cluster_embeddings,
    find_candidate_pairs,
    quantise,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_with_cosine(rng, vector, cosine):
    """Return a vector of random magnitude whose cosine similarity to ``vector`` is exactly ``cosine``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.01, 100)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.einsum("ik,jk->ij", unit_vectors, unit_vectors)


@pytest.mark.parametrize("width", [2, 64, 1100])
def test_int8_bound_keeps_all_matches_and_prunes_dissimilar_pairs(width):
    rng = np.random.default_rng(16)
    base_vectors = [
        *rng.normal(size=(50, width)),
        *rng.standard_cauchy(size=(50, width)),
    ]
    vectors = np.array(
        [
            *base_vectors,
            *[
                make_vector_with_cosine(rng, base, 0.93 + 1e-12)
                for base in base_vectors
            ],
        ]
    )
    tile = pa.Table.from_struct_array(quantise(pa.array(list(vectors))))
    indices = np.arange(len(vectors))
    is_candidate = np.zeros((len(indices), len(indices)), bool)
    for a, b in find_candidate_pairs(tile, indices, indices, 0.93):
        is_candidate[a, b] = True
    assert (
        is_candidate[cosine_similarity_matrix(vectors) >= 0.93].all()
        and not is_candidate[cosine_similarity_matrix(vectors) < 0.7].any()
    )


@pytest.mark.parametrize("width", [2, 64, 1100])
def test_int8_bound_is_tight_without_quantisation_error(width):
    vectors = (
        np.random.default_rng(18).integers(-127, 128, size=(200, width)).astype(float)
    )
    vectors[:, 0] = 127
    tile = pa.Table.from_struct_array(quantise(pa.array(list(vectors))))
    query_indices = np.array([0])
    for index, cosine in enumerate(cosine_similarity_matrix(vectors)[0]):
        assert [
            list(b)
            for _, b in find_candidate_pairs(
                tile, query_indices, np.array([index]), cosine
            )
        ] == [[index]]
        assert [
            list(b)
            for _, b in find_candidate_pairs(
                tile, query_indices, np.array([index]), cosine + 1e-7
            )
        ] == [[]]
    assert [
        list(b)
        for _, b in find_candidate_pairs(tile, query_indices, query_indices[:0], 0.93)
    ] == [[]]


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, as_if_large
):
    rng = np.random.default_rng(17)
    base_vectors = rng.normal(size=(40, 16))
    chain = [rng.normal(size=16)]
    for _ in range(30):
        chain.append(make_vector_with_cosine(rng, chain[-1], 0.94))
    dense_cluster = [
        make_vector_with_cosine(rng, base_vectors[0], 0.97) for _ in range(90)
    ] + [base_vectors[0]] * 60
    borderline = [
        make_vector_with_cosine(rng, base, 0.93 + rng.choice([-1e-10, 1e-10]))
        for base in base_vectors
    ]
    vectors = np.array(
        [*base_vectors, *chain, *dense_cluster, *borderline, *dense_cluster[80:100]]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 20
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = (cosine_similarity_matrix(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    cluster_ids = min_reachable_ids(ids, lambda a, b: adjacency[a, b])
    expected = [
        (vec_id, int(edges.sum()) - 1, cluster_id, vec_id == cluster_id)
        for vec_id, edges, cluster_id in zip(ids, adjacency, cluster_ids)
    ]
    embeddings_df = spark.createDataFrame(
        zip(ids, vectors.tolist(), map(int, labels)), EMBEDDING_SCHEMA
    )
    assert_same_rows(cluster_embeddings(embeddings_df, block_rows=32), expected)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [
        *[(n, vector, 1) for n, vector in enumerate(invalid_vectors)],
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singletons += [(22, [1.0, 2.0, 0.0], 1), (23, [-1.0, -2.0], 1)]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-320, 2e-320], 1),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(singletons + duplicates, EMBEDDING_SCHEMA),
        "vector",
        "kept",
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert_same_rows(cluster_embeddings(embeddings_df), expected)
    assert cluster_embeddings(embeddings_df.filter("false")).collect() == []
