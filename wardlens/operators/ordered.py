"""Running totals, ranks and quantiles within groups of any size.

A window function sends a whole group to one task, which fails on skewed data where one person or
stratum has a large share of the rows. This module range-partitions the rows into evenly sized
blocks regardless of group boundaries. Windows run within each block, and groups that span several
blocks combine their local results with the totals carried over from the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlens.sources.workspace import checkpoint

_BLOCK = "_block"
_GROUP = "_group"
_HASH = "_group_hash"
_BLOCK_KEYS = [_HASH, _GROUP, _BLOCK]

# Functions that merge two partial aggregates. Either input is null if it aggregated no values.
_COMBINERS = {
    F.sum: lambda a, b: zeroifnull(a) + zeroifnull(b),
    bit_or: lambda a, b: zeroifnull(a).bitwiseOR(zeroifnull(b)),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly preceding or strictly following the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    direction: Callable[[str], Column]

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def before(aggregate: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Define a running aggregate over the preceding rows.

    Supports ``F.sum`` and ``F.bit_or``, which give 0 if there are no such rows, and ``F.max`` and
    ``F.min``, which give null.
    """
    return RunningAggregate(aggregate, value, asc)


def after(aggregate: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Define a running aggregate over the following rows. See ``before`` for the supported aggregates."""
    return RunningAggregate(aggregate, value, desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into blocks by group and by sort order within each group."""

    rows: DataFrame
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group by ``keys``, treating null as a regular value. ``order_by`` should be unique within a group."""
        # Sort by a hash of the keys first, so that most comparisons only need to check one number.
        hashed = rows.withColumn(_HASH, xxhash64(*keys))
        partitioned = hashed.repartitionByRange(_HASH, *keys, *order_by).withColumn(
            _BLOCK, spark_partition_id()
        )
        # Range boundaries are sampled, so checkpoint to give every downstream read the same partitions.
        return cls(checkpoint(partitioned).withColumn(_GROUP, struct(*keys)), order_by)

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return the rows with per-group running aggregates, each defined with ``before`` or ``after``."""
        return self._scan(aggregates).drop(*_BLOCK_KEYS)

    def scanned(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Like ``scan``, but preserve the blocks so that a subsequent scan can use the results."""
        return replace(self, rows=checkpoint(self._scan(aggregates)))

    def _scan(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        local_results = self.rows.withColumns(
            {
                name: agg.over(_BLOCK_KEYS, self.order)
                for name, agg in aggregates.items()
            }
        )
        # At most two groups per block cross its boundaries, so the block count bounds the broadcast size.
        with_carries = local_results.join(
            broadcast(self._carries(aggregates)), _BLOCK_KEYS, "left"
        )
        combined_cols = {
            name: _COMBINERS[agg.aggregate](col(name), col(f"_carry.{name}"))
            for name, agg in aggregates.items()
        }
        return with_carries.withColumns(combined_cols).drop("_carry")

    def _carries(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute the totals carried into each block from the others, for groups that may cross a block boundary."""
        boundary_groups = (
            self.rows.groupBy(_BLOCK).agg(F.max(_HASH).alias(_HASH)).select(_HASH)
        )
        block_totals = (
            self.rows.join(broadcast(boundary_groups), _HASH, "left_semi")
            .groupBy(*_BLOCK_KEYS)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        carry_cols = [
            replace(agg, value=col(name)).over([_GROUP], [_BLOCK]).alias(name)
            for name, agg in aggregates.items()
        ]
        return block_totals.select(*_BLOCK_KEYS, struct(*carry_cols).alias("_carry"))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in the ``place`` column.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit within each partition before the shuffle, so no task receives the whole of a large group.
    """
    ranked = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(place) <= n)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values in each group.

    The built-in ``percentile`` collects a group's distinct values in one task. This function ranks
    them in blocks and aggregates only the two values on either side of each quantile's position.
    """
    frequency = col("_copies")
    count_below = col("_below")
    count_above = col("_above")
    value_counts = (
        rows.dropna(subset=[value])
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
    )
    ranked = OrderedGroups.of(value_counts, keys, [value]).scan(
        _below=before(F.sum, frequency), _above=after(F.sum, frequency)
    )

    def value_at(rank: Column) -> Column:
        return F.max(
            when(rank.between(count_below, count_below + frequency - 1), col(value))
        )

    def interpolate(quantile: float) -> Column:
        position = (count_below + frequency + count_above - 1) * float(quantile)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*keys).agg(
        *[interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
    )
