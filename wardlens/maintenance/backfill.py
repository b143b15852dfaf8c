"""A resumable backfill of the stay table, partitioned by admission month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    to_date,
)

from wardlens.columns import ADMIT_TIME_COL
from wardlens.plans.stays import with_indicator_columns
from wardlens.sources.tables import PartTable, glob_paths
from wardlens.sources.workspace import checkpoint

ADMIT_MONTH_COL = "admit_month"
UNKNOWN_MONTH = "unknown"


class MonthlyBackfill:
    """A backfill that writes months in batches (waves), each one table part with ``admit_month=YYYY-MM`` partitions.

    A month is finished once its batch is committed, and is never rewritten. The next run rewrites
    the months of an interrupted batch, whose partial output is never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._waves = PartTable(spark, folder)

    def finished_months(self) -> dict[str, str]:
        """Return a mapping from each finished month to its partition path."""
        return {
            path.rpartition("=")[2]: path
            for part_path in self._waves.parts.values()
            for path in glob_paths(self._waves.spark, part_path, f"{ADMIT_MONTH_COL}=*")
        }

    def run(
        self, stays: DataFrame, before: str | None = None, months_per_wave: int = 12
    ) -> list[str]:
        """Write the pending months of the stay table, optionally only those earlier than ``before`` ('YYYY-MM').

        Return the months written. Stays without an admission time are written last.
        """
        month = coalesce(
            date_format(to_date(ADMIT_TIME_COL), "yyyy-MM"), lit(UNKNOWN_MONTH)
        )
        is_pending = ~col(ADMIT_MONTH_COL).isin(list(self.finished_months()))
        if before is not None:
            is_pending &= col(ADMIT_MONTH_COL) < before
        pending_stays = checkpoint(
            stays.withColumn(ADMIT_MONTH_COL, month).filter(is_pending)
        )
        months = sorted(
            row[ADMIT_MONTH_COL]
            for row in pending_stays.select(ADMIT_MONTH_COL).distinct().collect()
        )

        for start in range(0, len(months), months_per_wave):
            batch = pending_stays.filter(
                col(ADMIT_MONTH_COL).isin(months[start : start + months_per_wave])
            )
            # Rebalance so that a small month gets one file and a large month is split across many tasks.
            output = with_indicator_columns(batch.hint("rebalance", ADMIT_MONTH_COL))
            self._waves.write(
                self._waves.last + 1, output, partition_by=[ADMIT_MONTH_COL]
            )
        if not self._waves.parts:
            self._waves.write(0, with_indicator_columns(pending_stays))
        return months

    def read(self) -> DataFrame:
        """Read the stays of all finished months. Filtering on ``admit_month`` prunes partitions."""
        return reduce(
            DataFrame.unionByName,
            [self._waves.read([part_number]) for part_number in self._waves.parts],
        )

    def summary(self) -> DataFrame:
        """Return the stay count, count of stays with any comorbidity, and total burden for each stored month."""
        return (
            self.read()
            .groupBy(ADMIT_MONTH_COL)
            .agg(
                count("*").alias("stays"),
                count_if(col("burden") > 0).alias("flagged_stays"),
                F.sum("burden").alias("total_burden"),
            )
        )
