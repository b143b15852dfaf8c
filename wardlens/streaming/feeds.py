"""Streaming source helpers and base classes for streaming jobs.

A diagnosis can be delivered or redelivered arbitrarily late and must still be counted exactly once.
No watermark could safely evict state, so the jobs do not use Spark's state store. They keep state
in their own tables, and each micro-batch reads and rewrites only the affected blocks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wardlens.columns import DIAGNOSIS_ID_COL, STAY_ID_COL, UNIT_STAY_ID_COL
from wardlens.operators.skew import get_shuffle_partitions
from wardlens.sources.blocks import BlockTable
from wardlens.sources.schemas import get_schema_ddl, select_required_columns
from wardlens.sources.tables import glob_paths


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table)).options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    )
    # By default, Spark silently skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def first_deliveries(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop diagnoses that are already stored. Both steps share one shuffle on the ID."""
    partitioned_df = batch_df.repartition(
        get_shuffle_partitions(batch_df), DIAGNOSIS_ID_COL
    )
    return partitioned_df.distinct().join(
        existing_df.select(DIAGNOSIS_ID_COL), DIAGNOSIS_ID_COL, "left_anti"
    )


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    Batch n reads each table as of version n and writes version n + 1. A batch replayed after a
    restart therefore reads the same snapshot and skips writes that were already committed.
    Create a new job instance to restart.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Process one micro-batch, advancing the tables to ``version``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output the job has written so far."""

    def _no_rows_of(self, stream_df: DataFrame) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in stream_df.schema
        ]
        return self.spark.range(0).select(*columns)

    def _check_progress(self) -> None:
        """Fail if the checkpoint was lost: batch IDs would reset and new batches would be skipped as already written."""
        has_batches = glob_paths(self.spark, self.folder, "*/part-00000001-*/_SUCCESS")
        if has_batches and not glob_paths(self.spark, self.folder, "progress/metadata"):
            raise RuntimeError(
                f"{self.folder} has lost its progress; replay the feed into a new folder"
            )

    def _start(self, stream_df: DataFrame, every: str | None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '15 minutes'), or with ``availableNow`` if unset."""
        self._check_progress()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df, batch_id + 1)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )


class UnitLookupFeedJob(FeedJob):
    """Streaming job with a unit-to-stay lookup, copied from ``patient`` into a block table on first start."""

    def __init__(self, patient: DataFrame, folder: str) -> None:
        super().__init__(patient.sparkSession, folder)
        self._patient = select_required_columns(
            patient, "patient", UNIT_STAY_ID_COL, STAY_ID_COL
        )
        self._unit_stays = BlockTable(
            self.spark, f"{folder}/lookups/unit_stays", UNIT_STAY_ID_COL
        )

    def reload_patients(self) -> None:
        """Refresh the lookup from ``patient`` so that later batches see new and corrected unit stays."""
        if self._unit_stays.exists:
            all_blocks = self._unit_stays.blocks_written_after(-1)
            self._unit_stays.replace(
                self._unit_stays.version + 1, all_blocks, self._patient
            )

    def _units_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the unit-to-stay lookup, pruned to the blocks that cover the batch's unit stay IDs."""
        return self._unit_stays.read(self._unit_stays.blocks_of(batch_df))

    def _start(self, stream_df: DataFrame, every: str | None) -> StreamingQuery:
        self._unit_stays.create(self._patient)
        return super()._start(stream_df, every)
