"""Test the shared operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    asc,
    bit_or,
    col,
    collect_list,
    desc,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tests.support.compare import assert_same_rows
from tests.support.tables import session_settings
from wardlens.functions.sizes import estimate_size
from wardlens.operators.baskets import count_code_pairs
from wardlens.operators.graphs import find_ancestors, connected_components
from wardlens.operators.ordered import OrderedGroups, after, before, exact_quantiles
from wardlens.operators.sieve import split_by_bloom_filter
from wardlens.operators.similarity import generate_candidate_pairs, find_similar_sets
from wardlens.operators.skew import BROADCAST_BYTES_SETTING, dimension_join, salted_join
from wardlens.operators.spans import range_join, with_span_mask
from wardlens.operators.tiles import replicate_to_tiles

texts = st.text("01.${}'\\\0é￮😀", max_size=3)
boundary_ints = st.sampled_from([-(2**31), -1, 0, 1, 2, 5, 2**31 - 1])
hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize(
    ("values", "data_type"), [(texts, "string"), (boundary_ints, "int")]
)
@hypothesis_settings
@given(data=st.data())
def test_span_mask_matches_brute_force(spark, values, data_type, data):
    bounds = data.draw(st.lists(st.tuples(values, values), max_size=40))
    spans = [(low, high, 1 << n) for n, (low, high) in enumerate(bounds)]
    probes = [
        None,
        *data.draw(st.lists(values)),
        *[bound for span in spans for bound in span[:2]],
    ]
    df = spark.createDataFrame([(probe,) for probe in probes], f"value {data_type}")
    expected = [
        (
            p,
            reduce(
                or_,
                [bit for lo, hi, bit in spans if p is not None and lo <= p <= hi],
                0,
            ),
        )
        for p in probes
    ]
    assert_same_rows(with_span_mask(df, "value", spans, "mask"), expected)


@hypothesis_settings
@given(
    bounds=st.lists(st.tuples(texts, texts), min_size=5, max_size=40),
    codes=st.sets(texts, min_size=10),
)
def test_range_join_matches_brute_force(spark, bounds, codes):
    ranges_df = spark.createDataFrame(
        [(*span, n) for n, span in enumerate(bounds)], "low string, high string, n int"
    )
    joined_df = range_join(
        spark.createDataFrame([(code,) for code in codes], "code string"), ranges_df
    )
    expected = [
        (code, n)
        for code in codes
        for n, (low, high) in enumerate(bounds)
        if low <= code <= high
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, as_if_large, how):
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr(
        "int(id) AS key", "explode(array('a', 'b')) AS value"
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how).collect())
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < 0.4
        < largest_partition_share(df.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr("int(id < 0) AS key")
    assert (
        largest_partition_share(
            salted_join(duplicates_df, spark.range(2).selectExpr("id AS key"), ["key"])
        )
        < 0.4
    )


@pytest.mark.parametrize(("side", "direction"), [(before, asc), (after, desc)])
def test_running_aggregates_match_window_functions(spark, as_if_large, side, direction):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "hot", "hot", str(rng.randrange(60))]),
            n,
            rng.choice([None, rng.randrange(999)]),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, n int, value int")
    groups = OrderedGroups.of(df, ["key"], ["n"])
    aggregates = {"total": F.sum, "bits": bit_or, "highest": F.max, "lowest": F.min}
    result_df = groups.scan(
        **{
            name: side(aggregate, col("value"))
            for name, aggregate in aggregates.items()
        }
    )

    window = (
        Window.partitionBy("key")
        .orderBy(direction("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total, bits, highest, lowest = (
        aggregate("value").over(window) for aggregate in aggregates.values()
    )
    assert_same_rows(
        result_df,
        df.select("*", zeroifnull(total), zeroifnull(bits), highest, lowest).collect(),
    )
    assert largest_partition_share(groups.rows) < 0.2


def test_recomputed_partitions_are_consistent_after_shuffle_output_loss(
    spark, as_if_large
):
    df = (
        spark.range(3000)
        .repartition(5)
        .selectExpr("if(id % 2 = 0, 0, id % 50) AS key", "id")
    )
    joined_df = salted_join(df, spark.range(50).selectExpr("id AS key"), ["key"])
    ranked_df = OrderedGroups.of(df, ["key"], ["id"]).scan(rank=before(F.sum, lit(1)))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for result_df in (joined_df, ranked_df):
        partitions = range(result_df.rdd.getNumPartitions())
        completed_rows = spark.sparkContext.runJob(result_df.rdd, list, partitions[::2])
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        recomputed_rows = spark.sparkContext.runJob(
            result_df.rdd, list, partitions[1::2]
        )
        assert_same_rows(result_df, completed_rows + recomputed_rows)


def test_exact_quantiles(spark, as_if_large):
    rng = random.Random(4)
    groups = {
        1: [5.0],
        2: [1.0, 2.0],
        3: [rng.choice([1.5, rng.random() * 3]) for _ in range(701)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (2, None),
        (4, None),
    ]
    levels = {"a": 0, "b": 0.5, "c": 0.937, "d": 1}
    quantiles_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value", **levels
    )
    expected = [
        (key, *np.quantile(values, list(levels.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(quantiles_df, expected)


def test_connected_components_of_chains_cycles_and_stars(spark, as_if_large):
    chain = [(n, n + 1) for n in range(399)]
    cycle = [(1000 + n, 1000 + (n + 1) % 30) for n in range(30)]
    star = [(2000 + n, 2000) for n in range(300)]
    degenerate_edges = [
        (3000, 3001),
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
        (5000, None),
        (None, 0),
    ]
    labels_df = connected_components(
        spark.createDataFrame(chain + cycle + star + degenerate_edges, "a int, b int")
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(
        components_df,
        [(0, 399, 400), (1000, 1029, 30), (2000, 2299, 300), (3000, 3001, 2)],
    )


def test_ancestors_of_deep_paths_and_cycles(spark):
    parents = [(n, n + 1) for n in range(20)] + [
        (30, 31),
        (31, 30),
        (32, 30),
        (40, 40),
        (41, None),
    ]
    expected = [(n, ancestor) for n in range(20) for ancestor in range(n, 20)]
    expected += [
        (30, 30),
        (30, 31),
        (31, 31),
        (31, 30),
        (32, 32),
        (32, 30),
        (32, 31),
        (40, 40),
        (41, 41),
    ]
    assert_same_rows(
        find_ancestors(spark.createDataFrame(parents, "code int, parent int")), expected
    )


@pytest.mark.parametrize("min_stays", [1, 3, 70])
def test_code_pair_counts_with_many_codes_per_stay(spark, min_stays):
    rng = random.Random(5)
    codes = [f"{n:03d}" for n in range(30)]
    baskets = [codes] * 3 + [
        sorted(set(rng.choices(codes, range(30, 0, -1), k=rng.randrange(25))))
        for _ in range(300)
    ]
    rows = [
        (stay_id, code) for stay_id, basket in enumerate(baskets) for code in basket
    ]
    stay_codes_df = spark.createDataFrame(
        rows, "patienthealthsystemstayid bigint, code string"
    )
    pairs_df = count_code_pairs(stay_codes_df, min_stays, strip_width=4)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [
        (*pair, stay_count)
        for pair, stay_count in counts.items()
        if stay_count >= min_stays
    ]
    assert expected
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize(("threshold", "min_size"), [(0.7, 6), (0.5, 1), (0.9, 2)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold, min_size):
    rng = random.Random(6)
    sets = set()
    for size in [1, 2, 3, 5, 6, 7, 10, 12, 13, 17, 24, 25, 34, 60, 200, 230]:
        base = rng.sample(range(400), size)
        for _ in range(24):
            subset = rng.sample(base, size - rng.randint(0, size * 3 // 10))
            sets.add(
                frozenset(
                    subset + rng.sample(range(400), rng.randint(0, 1 + size // 10))
                )
            )
    sets = sorted(map(sorted, sets))
    expected = []
    for (a, items_a), (b, items_b) in combinations(enumerate(map(set, sets)), 2):
        overlap = len(items_a & items_b)
        union_size = len(items_a | items_b)
        if min(len(items_a), len(items_b)) >= min_size and Fraction(
            overlap, union_size
        ) >= Fraction(str(threshold)):
            expected.append((a, b, overlap, overlap / union_size))

    pairs_df = find_similar_sets(
        spark.createDataFrame(enumerate(sets), "id int, items array<int>"),
        threshold,
        min_size,
    )
    assert len(expected) > 20
    assert_same_rows(
        pairs_df.selectExpr(
            "least(id_a, id_b)", "greatest(id_a, id_b)", "shared", "similarity"
        ),
        expected,
    )


def test_candidate_pairs_for_hot_key_are_balanced_across_partitions(spark):
    keys_df = spark.range(2000).selectExpr(
        "id DIV 2000 AS key", "id", "9 AS size", "true AS upwards"
    )
    pair_counts = [
        count
        for _, count in generate_candidate_pairs(keys_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(pair_counts) == 2000**2 and max(pair_counts) < 1.5 * sum(pair_counts) / 8


def test_tiles_are_small_and_cover_each_pair_in_a_group_exactly_once(
    spark, as_if_large
):
    df = spark.range(90).selectExpr("if(id < 70, 0, id DIV 4) AS key", "id")
    tiles = (
        replicate_to_tiles(df, "key", "id", 10)
        .groupBy("key", "tile")
        .agg(collect_list(struct("id", "block")))
        .collect()
    )
    pairs = [
        (a.id, b.id)
        for _, tile, members in tiles
        for a, b in combinations(sorted(members), 2)
        if sorted((a.block, b.block)) == list(tile)
    ]
    assert sorted(pairs) == [
        (a.id, b.id) for a, b in combinations(df.collect(), 2) if a.key == b.key
    ]
    assert max(len(members) for _, _, members in tiles) < 35


def test_size_estimate_includes_nested_strings(spark):
    def make_nested_df(text_expr: str):
        nested = (
            f"array(named_struct('x', {text_expr}), NULL) AS `a.b`",
            f"map('k', array({text_expr})) AS m",
        )
        return spark.range(0, 2, numPartitions=1).selectExpr(
            "id", f"binary({text_expr}) AS b", *nested
        )

    (count, null_bytes), (_, text_bytes) = estimate_size(
        make_nested_df("string(NULL)")
    ), estimate_size(make_nested_df("repeat('é', 50)"))
    assert (count, text_bytes - null_bytes) == (2, 2 * 3 * 100)
    assert estimate_size(make_nested_df("''").filter("false")) == (0, 0)


@pytest.mark.parametrize(("names", "is_broadcast"), [(1, True), (1000, False)])
def test_dimension_is_broadcast_only_within_byte_limit(spark, names, is_broadcast):
    dimension_df = spark.range(2).withColumn("names", array_repeat(lit("name"), names))
    with session_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = dimension_join(spark.range(3), dimension_df, "id", "left").select(
            "id", array_size("names")
        )
        assert_same_rows(joined_df, [(0, names), (1, names), (2, None)])
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast


@pytest.mark.parametrize(("max_words", "most"), [(1, 2001), (16, 600), (1 << 20, 200)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, max_words, most
):
    keys = [None, *range(-500, 500), *range(-500, 500)]
    lookup_keys = range(-500, 500, 10)
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    splits = split_by_bloom_filter(
        df,
        spark.createDataFrame([(key,) for key in lookup_keys], "key int"),
        "key",
        max_words,
    )
    candidates, rejected = (
        Counter(row.key for row in split_df.collect()) for split_df in splits
    )
    assert candidates + rejected == Counter(keys)
    assert rejected.keys().isdisjoint(lookup_keys) and candidates.total() <= most
