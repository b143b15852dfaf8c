"""Incrementally aggregate flag counts by charting day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from wardlens.columns import (
    CHARTED_TIME_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    LOADED_TIME_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions.times import is_late_arriving
from wardlens.operators.classify import extract_flagged_codes
from wardlens.operators.rollup import build_agg_exprs, roll_up, merge_flag_masks
from wardlens.rules import FLAGS
from wardlens.sources.blocks import BlockTable
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import persisted
from wardlens.streaming.feeds import UnitLookupFeedJob, first_deliveries

_DAY = "charted_day"
_DAYS_PER_BLOCK = 512


class DailyFlagCounts(UnitLookupFeedJob):
    """Maintains distinct diagnosis and stay counts per charting day and flag.

    State tables track the diagnoses already counted and each stay's flags per day, so nothing is
    double-counted across batches. Rows with no charted time, or loaded more than
    ``allowed_lateness_hours`` after it, are quarantined instead. Lateness depends only on the row's
    own timestamps, not on arrival order.
    """

    def __init__(
        self, patient: DataFrame, output_dir: str, allowed_lateness_hours: int = 168
    ) -> None:
        super().__init__(patient, output_dir)
        self._allowed_hours = allowed_lateness_hours
        self._set_aside = BlockTable(
            self.spark, f"{output_dir}/set_aside", DIAGNOSIS_ID_COL
        )
        self._counted = BlockTable(
            self.spark, f"{output_dir}/counted_diagnoses", DIAGNOSIS_ID_COL
        )
        self._stay_days = BlockTable(self.spark, f"{output_dir}/stay_days", STAY_ID_COL)
        self._counts = BlockTable(
            self.spark, f"{output_dir}/daily_counts", _DAY, _DAYS_PER_BLOCK
        )

    def start(self, diagnoses: DataFrame, every: str | None = None) -> StreamingQuery:
        quarantine_reason = when(col(CHARTED_TIME_COL).isNull(), "undated").when(
            is_late_arriving(self._allowed_hours), "late"
        )
        stream_df = select_required_columns(
            diagnoses,
            "diagnosis",
            DIAGNOSIS_ID_COL,
            UNIT_STAY_ID_COL,
            RAW_CODE_COL,
            CHARTED_TIME_COL,
            LOADED_TIME_COL,
        ).withColumn("reason", quarantine_reason)
        if not self._counts.exists:
            empty_rollup_df = self._no_rows_of(
                _roll_up_diagnoses(
                    _select_flagged_diagnoses(self._no_rows_of(stream_df)),
                    self._patient,
                )
            )
            self._set_aside.create(self._no_rows_of(stream_df))
            self._counted.create(self._no_rows_of(stream_df).select(DIAGNOSIS_ID_COL))
            self._stay_days.create(_merge_flags_by_stay_and_day(empty_rollup_df))
            self._counts.create(
                _compute_count_deltas(
                    empty_rollup_df, _merge_flags_by_stay_and_day(empty_rollup_df)
                )
            )
        return self._start(stream_df, every)

    def process(self, batch_df: DataFrame, version: int) -> None:
        diagnosis_blocks = self._counted.blocks_of(batch_df)
        quarantine_df = first_deliveries(
            batch_df.filter("reason IS NOT NULL"),
            self._set_aside.read(diagnosis_blocks, version - 1),
        )
        self._set_aside.append(version, diagnosis_blocks, quarantine_df)
        new_diagnoses_df = first_deliveries(
            _select_flagged_diagnoses(batch_df),
            self._counted.read(diagnosis_blocks, version - 1),
        )
        with persisted(new_diagnoses_df):
            self._counted.append(
                version, diagnosis_blocks, new_diagnoses_df.select(DIAGNOSIS_ID_COL)
            )
            self._count(
                _roll_up_diagnoses(
                    new_diagnoses_df, self._units_around(new_diagnoses_df)
                ),
                version,
            )

    def _count(self, rollup_df: DataFrame, version: int) -> None:
        with self._stay_days.touched_by(rollup_df) as stay_blocks:
            previous_flags_df = self._stay_days.read(stay_blocks, version - 1)
            day_blocks = self._counts.blocks_of(rollup_df)
            self._stay_days.replace(
                version,
                stay_blocks,
                _merge_flags_by_stay_and_day(
                    previous_flags_df.unionByName(rollup_df.drop("diagnoses"))
                ),
            )
            combined_df = self._counts.read(day_blocks, version - 1).unionByName(
                _compute_count_deltas(rollup_df, previous_flags_df)
            )
            self._counts.replace(version, day_blocks, _sum_by_day_and_flag(combined_df))

    def read(self) -> DataFrame:
        return self._counts.read()

    def set_aside(self) -> DataFrame:
        """Return the deduplicated late-arriving and undated diagnoses with their quarantine ``reason``."""
        return self._set_aside.read()


def _select_flagged_diagnoses(df: DataFrame) -> DataFrame:
    on_time_df = extract_flagged_codes(
        df.filter("reason IS NULL"), DIAGNOSIS_ID_COL, CHARTED_TIME_COL
    )
    return on_time_df.select(
        DIAGNOSIS_ID_COL,
        UNIT_STAY_ID_COL,
        to_date(CHARTED_TIME_COL).alias(_DAY),
        FLAG_MASK_COL,
    )


def _roll_up_diagnoses(flagged_df: DataFrame, units_df: DataFrame) -> DataFrame:
    return roll_up(
        flagged_df.withColumn("diagnoses", lit(1)),
        units_df,
        by=[_DAY, FLAG_MASK_COL],
        diagnoses=F.sum,
    )


def _merge_flags_by_stay_and_day(flags_df: DataFrame) -> DataFrame:
    return flags_df.groupBy(STAY_ID_COL, _DAY).agg(merge_flag_masks())


def _sum_by_day_and_flag(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(_DAY, "flag").agg(
        *build_agg_exprs({"diagnoses": F.sum, "stays": F.sum})
    )


def _compute_count_deltas(
    rollup_df: DataFrame, previous_flags_df: DataFrame
) -> DataFrame:
    """Compute the diagnosis and stay count increments per day and flag.

    A stay is counted only if ``previous_flags_df`` does not already record that flag for it on that day.
    """
    stay_deltas_df = (
        _merge_flags_by_stay_and_day(rollup_df)
        .join(
            previous_flags_df.withColumnRenamed(FLAG_MASK_COL, "seen"),
            [STAY_ID_COL, _DAY],
            "left",
        )
        .selectExpr(
            _DAY,
            f"{FLAG_MASK_COL} & ~coalesce(seen, 0L) AS {FLAG_MASK_COL}",
            "0L AS diagnoses",
            "1L AS stays",
        )
    )
    deltas_df = rollup_df.selectExpr(
        _DAY, FLAG_MASK_COL, "diagnoses", "0L AS stays"
    ).union(stay_deltas_df)
    return _sum_by_day_and_flag(deltas_df.withColumn("flag", explode(FLAGS.members())))
