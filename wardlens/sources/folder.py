"""Read input tables stored as ``<name>.parquet`` files or directories under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    """Read ``patient`` and ``diagnosis``, followed by any ``extra_tables``."""
    return [
        read_table(spark, data_dir, name)
        for name in ("patient", "diagnosis", *extra_tables)
    ]
