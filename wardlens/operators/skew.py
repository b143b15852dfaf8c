"""Skew-aware lookup joins for data that cannot be pre-aggregated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardlens.functions.literals import typed_literal
from wardlens.functions.sizes import estimate_size
from wardlens.sources.workspace import checkpoint

HOT_KEY_ROWS_SETTING = "spark.wardlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_ROWS_SETTING = "spark.wardlens.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES_SETTING = "spark.wardlens.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
MAX_HOT_KEYS = 256
_SAMPLES_AT_THRESHOLD = 50
_SALTS_AT_THRESHOLD = 16
_SALTS_PER_TASK = 4


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> dict[int, int]:
    """Return a mapping of key hash to salt count for keys with roughly ``threshold`` rows or more.

    The threshold defaults to ``spark.wardlens.hotKeyRows``. Key frequencies are estimated from a
    sample, which affects a join's partitioning but never its result. Only the ``MAX_HOT_KEYS`` most
    frequent keys are returned; any key beyond that limit has under 0.4% of the rows.
    """
    threshold = threshold or _get_int_conf(
        df, HOT_KEY_ROWS_SETTING, DEFAULT_HOT_KEY_ROWS
    )
    min_sample_count = min(_SAMPLES_AT_THRESHOLD, threshold)
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(df)
    sample = df.select(*keys).sample(min_sample_count / threshold, seed=0)
    counts = (
        sample.groupBy(xxhash64(*keys)).count().filter(col("count") >= min_sample_count)
    )
    top_keys = counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    return {
        key_hash: min(_SALTS_AT_THRESHOLD * count // min_sample_count, max_salts)
        for key_hash, count in top_keys
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Return the same result as ``df.join(lookup, keys, how)``, salting the hot keys of ``df``.

    Only the lookup rows for hot keys are replicated; with no hot keys this is a regular join.
    Adaptive query execution is not sufficient here, because it does not split a skewed join that
    reads directly from an aggregate.

    Unless ``hot`` is given, ``detect_hot_keys`` eagerly scans the key columns of ``df``,
    so pass a table or a checkpoint rather than an expensive query.

    Pass ``row_id`` if a column distinguishes rows that share a key. Otherwise the salt also depends
    on the partition id, which prevents Spark from pushing later filters down to the scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    keys = list(keys)
    hot = detect_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, keys, how)

    key_types = dict(df.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(key_types[key]) for key in keys])
    salt_counts_by_hash = map_from_arrays(
        typed_literal(list(hot), "array<bigint>"),
        typed_literal(list(hot.values()), "array<int>"),
    )
    is_hot = key_hash.isin(list(hot))
    num_salts = salt_counts_by_hash[key_hash]
    # The partition id spreads even identical rows across salts, and is stable across task retries.
    salt = pmod(
        F.hash(row_id) if row_id else F.hash(spark_partition_id(), *df.columns),
        num_salts,
    )
    salted = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    group: str | None = None,
) -> DataFrame:
    """Join ``df`` to a typically small dimension table, such as hospitals or a code dictionary.

    The dimension is broadcast if its estimated size is within ``spark.wardlens.maxBroadcastRows`` and
    ``maxBroadcastBytes``; otherwise a salted join is used. If the join fans out rows that are then
    aggregated, and no group is large, pass the grouping column as ``group`` to shuffle before the
    fan-out instead of after it.
    """
    dimension = checkpoint(dimension)
    row_count, size_bytes = estimate_size(dimension)
    exceeds_row_limit = row_count > _get_int_conf(
        df, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS
    )
    if exceeds_row_limit or size_bytes > _get_int_conf(
        df, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    ):
        return salted_join(checkpoint(df), dimension, [key], how)
    dimension = broadcast(dimension)
    if group and how == "inner":
        df = df.join(dimension, key, "left_semi").repartition(
            get_shuffle_partitions(df), group
        )
    return df.join(dimension, key, how)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
