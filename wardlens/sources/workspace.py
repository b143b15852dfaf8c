"""Checkpointing and caching helpers, and the shared directories for scratch data and default job output."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULTS_SETTING = "spark.wardlens.resultsDir"
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_log = logging.getLogger(__name__)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    It may be left unset only in local mode, where a temporary directory is used.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for scratch data under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_persistent_dir(spark: SparkSession) -> str:
    """Return the warehouse directory, or the checkpoint directory if a cluster uses the default warehouse.

    Spark's default warehouse may be on the driver's local disk, which executors cannot access.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if _is_local(spark) or not (
        warehouse_dir.startswith("file:") and warehouse_dir.endswith("/spark-warehouse")
    ):
        return warehouse_dir
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {RESULTS_SETTING} or the warehouse to a folder that all executors share"
        )
    _log.warning(
        "results are stored below %s; set %s to keep them apart from scratch data",
        checkpoint_dir,
        RESULTS_SETTING,
    )
    return checkpoint_dir.rstrip("/")


def new_result_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path under ``spark.wardlens.resultsDir``, falling back to the warehouse or checkpoint directory."""
    results_dir = (
        spark.conf.get(RESULTS_SETTING, None)
        or f"{_get_persistent_dir(spark)}/wardlens-results"
    )
    return f"{results_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def materialize_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet. Unlike ``checkpoint``, this allows column pruning on read."""
    scratch_dir = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(scratch_dir, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` until the context exits, letting AQE coalesce small partitions.

    By default a cached plan keeps all of its partitions, and each is written as a separate file.
    """
    with setting(rows.sparkSession, _ADAPT_CACHED_PLANS, "true"):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` until the context exits, preserving lineage and leaving no files behind.

    This gives Spark accurate size statistics, so it broadcasts the DataFrame only if it is small.
    """
    with persisted(rows):
        rows.count()
        yield rows


def checkpoint_with_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with accurate size statistics, for use in iterative self-joins.

    A plain checkpoint inherits the planner's size estimate, which joins multiply. The number of digits
    in the estimate would double with each iteration, until computing it took longer than the job itself.
    """
    with persisted(rows):
        return checkpoint(rows)
