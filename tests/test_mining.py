"""Tests for code networks and near-duplicate detection, using brute-force references and synthetic data."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, fetch_sql_rows
from wardlens.mining import duplicates, jobs, network, sql
from wardlens.plans.stays import read_stay_codes


def stay_codes(spark, code_sets):
    rows = [
        (stay_id, code)
        for stay_id, codes in enumerate(code_sets)
        for code in set(codes)
    ]
    return spark.createDataFrame(rows, "patienthealthsystemstayid bigint, code string")


def build_weight_matrix(edges):
    codes = sorted({code for code, _, _ in edges})
    code_to_index = {code: i for i, code in enumerate(codes)}
    weights = np.zeros((len(codes), len(codes)))
    for a, b, weight in edges:
        weights[code_to_index[a], code_to_index[b]] = weight
    return codes, weights


def assert_solves_pagerank(result, edges):
    codes, weights = build_weight_matrix(edges)
    rows = sorted(result.collect())
    assert [row[:3] for row in rows] == list(
        zip(codes, (weights > 0).sum(0), weights.sum(0))
    )
    if codes:
        coefficients = np.eye(len(codes)) - 0.85 * weights / weights.sum(0)
        solution = np.linalg.solve(coefficients, np.full(len(codes), 0.15 / len(codes)))
        assert [row.centrality for row in rows] == pytest.approx(solution, rel=1e-7)


def test_centrality_solves_pagerank_equations(spark, data_dir):
    assert_solves_pagerank(
        jobs.code_network_centrality(spark, data_dir),
        fetch_sql_rows(sql.CODE_NETWORK_EDGES, data_dir),
    )


def test_centrality_on_slowly_converging_path_and_star_graphs(spark):
    path = [[f"1{n:02d}", f"1{n + 1:02d}"] for n in range(40)]
    star = [["200", f"2{n:02d}"] for n in range(1, 60)]
    edges = network.build_code_network(
        stay_codes(spark, (path + star) * 3 + [["300", "301"]] * 500)
    )
    assert_solves_pagerank(network.centrality(edges), edges.collect())


def test_communities_cover_all_codes_and_exceed_modularity_threshold(
    spark, data_dir, sample_dir
):
    codes, weights = build_weight_matrix(
        fetch_sql_rows(sql.CODE_NETWORK_EDGES, data_dir)
    )
    rows = sorted(jobs.code_network_communities(spark, data_dir).collect())
    assert [row.code for row in rows] == codes

    labels = np.array([row.community for row in rows])
    same_community = labels[:, None] == labels
    weighted_degree = weights.sum(0)
    assert [row.community_codes for row in rows] == list(same_community.sum(0))
    assert [row.internal_share for row in rows] == pytest.approx(
        (weights * same_community).sum(0) / weighted_degree
    )
    if data_dir == sample_dir:
        assert (
            (weights - np.outer(weighted_degree, weighted_degree) / weights.sum())
            * same_community
        ).sum() / weights.sum() > 0.15


def test_no_single_node_move_improves_modularity(spark, test_data):
    edges = network.build_code_network(read_stay_codes(spark, str(test_data / "sf0.1")))
    _, weights = build_weight_matrix(edges.collect())
    _, labels = np.unique(
        [row.community for row in sorted(network.detect_communities(edges).collect())],
        return_inverse=True,
    )
    modularity_matrix = (
        weights - np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    )
    np.fill_diagonal(modularity_matrix, 0)
    gains = np.stack(
        [
            modularity_matrix[:, labels == label].sum(1)
            for label in range(labels.max() + 1)
        ],
        axis=1,
    )
    assert (gains.max(1) <= gains[np.arange(len(labels)), labels] + 1e-6).all()
    with pytest.raises(RuntimeError, match="not settled"):
        network.detect_communities(edges, max_sweeps=1)


def test_community_detection_converges_with_many_tied_codes(spark):
    hubs = [str(code) for code in range(100, 108)]
    tied_codes = [str(code) for code in range(200, 240)]
    pairs = [(hub, code, 5) for hub in hubs for code in tied_codes] + [
        (a, b, 1000) for a, b in zip(hubs[::2], hubs[1::2])
    ]
    symmetric_pairs = pairs + [(b, a, weight) for a, b, weight in pairs]
    edges = spark.createDataFrame(
        symmetric_pairs, "code string, neighbour string, weight bigint"
    )
    community_sizes = (
        network.detect_communities(edges, max_sweeps=30).groupBy("community").count()
    )
    assert_same_rows(community_sizes, [(hub, 12) for hub in hubs[1::2]])


def test_recovers_planted_communities_despite_code_shared_by_all_stays(spark):
    rng = random.Random(7)
    codes_by_indicator = {
        "congestive_heart_failure": [
            "428.0",
            "428.1",
            "428.9",
            "786.0",
            "786.1",
            "782.3",
        ],
        "liver_disease": ["571.2", "571.5", "572.3", "789.5", "782.4", "572.2"],
        None: ["800", "801", "802", "803", "804", "805"],
    }
    code_sets = [
        ["518.81", *rng.sample(codes, 3)]
        for codes in codes_by_indicator.values()
        for _ in range(100)
    ]
    rows = {
        row.code: row
        for row in network.detect_communities(
            network.build_code_network(stay_codes(spark, code_sets))
        ).collect()
    }
    assert len({row.community for row in rows.values()}) == 3
    for indicator, codes in codes_by_indicator.items():
        assert len({rows[code].community for code in codes}) == 1
        assert {rows[code].leading_indicator for code in codes} == {indicator}


def test_finds_all_pairs_for_heavily_duplicated_code_set(spark, as_if_large):
    code_sets = (
        [set("abcdefg")] * 40
        + [set("abcdef")] * 9
        + [set("abcde")] * 3
        + [set("uvwxyz")]
    )
    expected = [
        (
            a,
            b,
            len(code_sets[a] & code_sets[b]),
            len(code_sets[a] & code_sets[b]) / len(code_sets[a] | code_sets[b]),
        )
        for a, b in combinations(range(49), 2)
    ]
    assert_same_rows(
        duplicates.find_similar_pairs(stay_codes(spark, code_sets), stays_per_block=4),
        expected,
    )


def test_finds_all_pairs_for_near_duplicates_of_one_template(spark):
    code_sets = [[*"abcdefgh", f"own{i}"] for i in range(2000)]
    pairs = duplicates.find_similar_pairs(stay_codes(spark, code_sets))
    assert_same_rows(
        pairs.groupBy("shared_codes", "similarity").count(), [(8, 0.8, 1_999_000)]
    )
