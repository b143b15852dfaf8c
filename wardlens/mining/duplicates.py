"""Detect stays with identical or near-identical codes, such as copied problem lists and duplicate registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.columns import CODE_COL, STAY_ID_COL
from wardlens.operators.baskets import compute_code_support
from wardlens.operators.similarity import find_similar_sets
from wardlens.operators.skew import salted_join
from wardlens.sources.workspace import checkpoint

STAYS_PER_BLOCK = 200


def _build_code_sets(
    stay_codes: DataFrame, min_codes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct code sets, each sorted rarest code first, and the stay-to-set mapping.

    A set's ``id`` is its lowest stay id and ``copies`` is its stay count.
    """
    stay_codes = checkpoint(stay_codes)
    baskets = checkpoint(
        stay_codes.join(broadcast(compute_code_support(stay_codes)), CODE_COL)
        .groupBy(STAY_ID_COL)
        .agg(
            sort_array(collect_list(struct("stays", CODE_COL)))[CODE_COL].alias("items")
        )
        .filter(size("items") >= min_codes)
    )
    code_sets = checkpoint(
        baskets.groupBy("items").agg(
            F.min(STAY_ID_COL).alias("id"), count("*").alias("copies")
        )
    )
    return code_sets, salted_join(baskets, code_sets, ["items"], row_id=STAY_ID_COL)


def find_exact_duplicates(stay_codes: DataFrame, min_codes: int = 6) -> DataFrame:
    """Return each stay whose code set is identical to another stay's, with the lowest stay id in its group.

    The output has one row per stay, whereas listing pairs would be quadratic in the group size.
    """
    _, members = _build_code_sets(stay_codes, min_codes)
    return members.filter("copies > 1").selectExpr(
        STAY_ID_COL, "id AS first_stay", "copies", "sort_array(items) AS codes"
    )


def find_similar_pairs(
    stay_codes: DataFrame,
    threshold: float = 0.7,
    min_codes: int = 6,
    stays_per_block: int = STAYS_PER_BLOCK,
) -> DataFrame:
    """Return all pairs of stays with at least ``min_codes`` codes each and Jaccard similarity >= ``threshold``.

    The result is exact. Only distinct code sets are compared. They are then joined back to their
    stays in blocks, which spreads the pairs of a heavily duplicated set across many tasks.
    """
    code_sets, members = _build_code_sets(stay_codes, min_codes)
    num_blocks = ceil(col("copies") / stays_per_block)
    self_pairs = code_sets.filter("copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", "size(items) AS shared", "1D AS similarity"
    )
    pairs = find_similar_sets(code_sets, threshold, min_codes).unionByName(self_pairs)
    for side in "ab":
        pairs = pairs.join(
            code_sets.select(
                col("id").alias(f"id_{side}"), num_blocks.alias(f"blocks_{side}")
            ),
            f"id_{side}",
        )
    members = members.select("id", pmod(xxhash64(STAY_ID_COL), num_blocks), STAY_ID_COL)
    for side in "ab":
        replicated_pairs = pairs.withColumn(
            "block", expr(f"explode(sequence(0L, blocks_{side} - 1))")
        )
        pairs = replicated_pairs.join(
            members.toDF(f"id_{side}", "block", f"member_{side}"),
            [f"id_{side}", "block"],
        )
    return pairs.filter("id_a <> id_b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS stay_a",
        "greatest(member_a, member_b) AS stay_b",
        "shared AS shared_codes",
        "similarity",
    )
