"""Exact Jaccard set similarity join that avoids comparing every pair of sets with an item in common.

Items are sorted by ascending frequency. If a set shares all but ``slack`` of its items with another,
their k-th shared item is among its first ``slack + k``. The first few items shared by two similar sets
are therefore one of a small number of combinations, and these signatures serve as join keys (multi-item
prefix filtering; Wang, Li and Feng, 2012). With a fixed vocabulary, a single-item signature would match
a constant fraction of all sets. A signature of four rare items yields almost no false positives.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    size,
)

from wardlens.functions.literals import typed_literal
from wardlens.operators.skew import dimension_join, get_shuffle_partitions
from wardlens.sources.workspace import checkpoint

# (min size, max size, items per signature), based on the smaller set of a pair. Larger sets have
# more slack, so they use shorter signatures to limit the number of combinations.
_SIGNATURE_LENGTHS = ((1, 12, 4), (13, 24, 3), (25, 200, 2), (201, 2**31 - 1, 1))
SETS_PER_BLOCK = 100


def _ceil_fraction_sql(fraction: Fraction, size_sql: str) -> str:
    """Build SQL for ``ceil(fraction * size_sql)`` using only integer arithmetic."""
    return f"cast(({fraction.numerator}L * ({size_sql}) + {fraction.denominator - 1}L) DIV {fraction.denominator}L AS int)"


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Generate each set's signatures for matching sets of equal or smaller size.

    Signatures marked ``upwards`` are also used to match larger sets.
    """

    def build_slack_sql(other_size: str) -> str:
        return f"size - {_ceil_fraction_sql(threshold / (1 + threshold), f'size + {other_size}')}"

    tiers = [
        {
            "low": max(low, min_size),
            "high": high,
            "length": min(length, math.ceil(threshold * max(low, min_size))),
        }
        for low, high, length in _SIGNATURE_LENGTHS
    ]
    signatures = (
        sets.select(
            "id",
            "items",
            "size",
            inline(
                typed_literal(tiers, "array<struct<low int, high int, length int>>")
            ),
        )
        .withColumn(
            "partner", expr(f"greatest(low, {_ceil_fraction_sql(threshold, 'size')})")
        )
        .filter("partner <= least(size, high)")
        .selectExpr(
            "*",
            f"{build_slack_sql('partner')} AS slack",
            "0 AS position",
            "cast(low AS bigint) AS key",
        )
    )
    for k in range(1, max(tier["length"] for tier in tiers) + 1):
        positions = expr(
            f"if({k} <= length, sequence(position + 1, slack + {k}), array(position))"
        )
        signatures = signatures.withColumn("position", explode(positions))
        signatures = signatures.withColumn(
            "key", expr("xxhash64(key, element_at(items, position))")
        )
    return signatures.selectExpr(
        "key",
        "id",
        "size",
        f"size <= high AND position <= {build_slack_sql('size')} + length AS upwards",
    )


def generate_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each set ``a`` with every set ``b`` that shares one of its ``upwards`` signatures.

    Near-duplicates of one template all share a signature, which skews the join. To spread the load,
    each signature's sets are counted and hashed into blocks, and each pair of blocks is joined separately.
    """
    signature_counts = signatures.groupBy("key").agg(
        count("*").alias("sets"), bool_or("upwards").alias("used")
    )
    shared_signatures = signature_counts.filter("sets > 1 AND used").select(
        "key", ceil(col("sets") / SETS_PER_BLOCK).alias("blocks")
    )
    members = checkpoint(dimension_join(signatures, shared_signatures, "key"))
    join_keys = ["key", "block_a", "block_b"]

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_exprs = [
            f"pmod(xxhash64(id), blocks) AS block_{side}",
            f"explode(sequence(0L, blocks - 1)) AS block_{other_side}",
        ]
        # An explicit partition count stops AQE from coalescing this small input before the join fans it out.
        replicated = df.selectExpr(
            "key", f"id AS id_{side}", f"size AS size_{side}", *block_exprs
        )
        return replicated.repartition(get_shuffle_partitions(df), *join_keys)

    return build_join_side(members.filter("upwards"), "a", "b").join(
        build_join_side(members, "b", "a"), join_keys
    )


def find_similar_sets(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` items and a Jaccard similarity of at least ``threshold``.

    ``sets`` must have a unique ``id`` and an ``items`` array sorted in the same global order for all
    sets, ideally rarest first. Deduplicate identical sets beforehand. Returns each pair once, as
    ``id_a``, ``id_b``, the number of ``shared`` items and the ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = sets.select("id", "items", size("items").alias("size")).filter(
        col("size") >= min_size
    )

    candidates = (
        generate_candidate_pairs(_generate_signatures(sets, exact_threshold, min_size))
        .filter(
            f"(size_a < size_b OR size_a = size_b AND id_a < id_b) AND size_a >= {_ceil_fraction_sql(exact_threshold, 'size_b')}"
        )
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.join(sets.toDF("id_a", "items_a", "size_a"), "id_a")
        .join(sets.toDF("id_b", "items_b", "size_b"), "id_b")
        .withColumn("shared", size(array_intersect("items_a", "items_b")))
        .filter(
            f"shared >= {_ceil_fraction_sql(exact_threshold / (1 + exact_threshold), 'size_a + size_b')}"
        )
        .selectExpr(
            "id_a",
            "id_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )
