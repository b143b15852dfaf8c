"""Partition pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardlens.operators.skew import dimension_join


def replicate_to_tiles(
    df: DataFrame, key: str, id_col: str, rows_per_block: int
) -> DataFrame:
    """Replicate each row to the tiles needed to compare it with all other rows sharing its ``key``.

    Each group is hash-partitioned on ``id_col`` into blocks of about ``rows_per_block`` rows. A ``tile``
    is a pair of blocks, ``low`` and ``high``. Comparing rows across a tile's two ``block`` values, or
    all of its rows if both are the same, covers every pair in the group exactly once. A group that
    fits in one block forms a single tile, and its rows are not replicated.

    ``df`` is read twice, so pass a table or a checkpoint rather than an expensive query.
    """
    block_count_expr = ceil(count("*") / rows_per_block).cast("int").alias("_blocks")
    large_groups = df.groupBy(key).agg(block_count_expr).filter("_blocks > 1")
    num_blocks = coalesce("_blocks", lit(1))
    tile = struct(
        least("block", "_partner").alias("low"),
        greatest("block", "_partner").alias("high"),
    )
    return (
        dimension_join(df, large_groups, key, "left")
        .withColumn("block", pmod(xxhash64(id_col), num_blocks).cast("int"))
        .withColumn("_partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("tile", tile)
        .drop("_blocks", "_partner")
    )
