"""Count code co-occurrences across stays (frequent pair mining).

The input has one row per stay and full code. The valid code formats allow only 122,100 distinct
full codes, which bounds the size of each stay's basket and of any table with one row per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
)

from wardlens.columns import CODE_COL, STAY_ID_COL
from wardlens.functions.masks import MAX_NAMES
from wardlens.sources.workspace import checkpoint

PAIR_CHUNK_SIZE = 64


def compute_code_support(stay_codes: DataFrame) -> DataFrame:
    """Count the ``stays`` that contain each code. The result is small enough to broadcast."""
    return stay_codes.groupBy(CODE_COL).agg(count("*").alias("stays"))


def count_code_pairs(
    stay_codes: DataFrame, min_support: int, strip_width: int = PAIR_CHUNK_SIZE
) -> DataFrame:
    """Return the exact ``stays`` count of every pair ``code_a`` < ``code_b`` found in at least ``min_support`` stays.

    Three optimisations avoid enumerating every pair in every stay:

    * A code in fewer than ``min_support`` stays cannot be in a frequent pair, so it is pruned first.
    * Fewer than ``min_support`` stays cannot make a pair frequent on their own. The largest baskets
      are therefore left out of candidate generation and only add to the counts of other stays' pairs.
    * The remaining baskets are split into chunks that are distributed across tasks. Identical chunks
      are expanded once, and pair counts are partially aggregated before the shuffle.
    """
    frequent_codes = compute_code_support(stay_codes).filter(
        col("stays") >= min_support
    )
    baskets = checkpoint(
        stay_codes.join(broadcast(frequent_codes), CODE_COL, "left_semi")
        .groupBy(STAY_ID_COL)
        .agg(sort_array(collect_list(CODE_COL)).alias("codes"))
        .filter(size("codes") >= 2)
    )
    large_baskets = baskets.select(STAY_ID_COL, size("codes").alias("width")).filter(
        col("width") > strip_width
    )
    largest_stay_ids = [
        row[STAY_ID_COL]
        for row in large_baskets.orderBy(desc("width")).take(
            min(min_support - 1, MAX_NAMES)
        )
    ]

    pairs = _explode_basket_pairs(
        baskets.filter(~col(STAY_ID_COL).isin(largest_stay_ids)), strip_width
    )
    if largest_stay_ids:
        bit_index = (
            array_position(lit(largest_stay_ids), col(STAY_ID_COL)).cast("int") - 1
        )
        stay_bitmaps = (
            baskets.filter(col(STAY_ID_COL).isin(largest_stay_ids))
            .select(explode("codes").alias(CODE_COL), bit_index.alias("bit"))
            .groupBy(CODE_COL)
            .agg(expr("bit_or(shiftleft(1L, bit))"))
        )
        pairs = (
            pairs.join(
                broadcast(stay_bitmaps.toDF("code_a", "hold_a")), "code_a", "left"
            )
            .join(broadcast(stay_bitmaps.toDF("code_b", "hold_b")), "code_b", "left")
            .selectExpr(
                "code_a",
                "code_b",
                "stays + coalesce(bit_count(hold_a & hold_b), 0) AS stays",
            )
        )
    return pairs.filter(col("stays") >= min_support)


def _explode_basket_pairs(baskets: DataFrame, strip_width: int) -> DataFrame:
    """Generate and count the code pairs in the baskets, one chunk at a time.

    Each chunk (``strip``) is a suffix of a basket. Its first ``strip_width`` codes are each paired
    with every later code.
    """
    return (
        baskets.selectExpr(
            "codes", f"explode(sequence(1, size(codes) - 1, {strip_width})) AS start"
        )
        .groupBy(expr("slice(codes, start, size(codes)) AS strip"))
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*", f"posexplode(slice(strip, 1, {strip_width})) AS (position, code_a)"
        )
        .selectExpr(
            "copies",
            "code_a",
            "explode(slice(strip, position + 2, size(strip))) AS code_b",
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("copies").alias("stays"))
    )
