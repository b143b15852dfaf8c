"""Streaming ingestion of diagnoses into a clean table of stay codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardlens.columns import (
    CHARTED_TIME_COL,
    CODE_COL,
    DIAGNOSIS_ID_COL,
    LOADED_TIME_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions.codes import truncate_code, is_non_empty
from wardlens.functions.times import is_late_arriving
from wardlens.operators.skew import detect_hot_keys, salted_join
from wardlens.sources.blocks import BlockTable
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import persisted
from wardlens.streaming.feeds import UnitLookupFeedJob, first_deliveries


class DiagnosisIngest(UnitLookupFeedJob):
    """Appends each diagnosis exactly once, to the clean table or to the quarantine table with a rejection reason."""

    def __init__(self, patient: DataFrame, folder: str) -> None:
        super().__init__(patient, folder)
        self._clean = BlockTable(self.spark, f"{folder}/stay_codes", DIAGNOSIS_ID_COL)
        self._quarantine = BlockTable(
            self.spark, f"{folder}/quarantine", DIAGNOSIS_ID_COL
        )

    def start(self, diagnoses: DataFrame, every: str | None = None) -> StreamingQuery:
        input_df = select_required_columns(
            diagnoses,
            "diagnosis",
            DIAGNOSIS_ID_COL,
            UNIT_STAY_ID_COL,
            RAW_CODE_COL,
            CHARTED_TIME_COL,
            LOADED_TIME_COL,
        )
        stream_df = input_df.select(
            DIAGNOSIS_ID_COL,
            UNIT_STAY_ID_COL,
            RAW_CODE_COL,
            is_late_arriving().alias("late"),
        )
        if not self._quarantine.exists:
            clean_df, quarantined_df = _split_clean_and_quarantined(
                self._no_rows_of(
                    stream_df.join(_mark_known_units(self._patient), UNIT_STAY_ID_COL)
                )
            )
            self._clean.create(clean_df)
            self._quarantine.create(quarantined_df)
        return self._start(stream_df, every)

    def process(self, batch_df: DataFrame, version: int) -> None:
        blocks = self._clean.blocks_of(batch_df)
        clean_ids, quarantined_ids = (
            table.read(blocks, version - 1).select(DIAGNOSIS_ID_COL)
            for table in (self._clean, self._quarantine)
        )
        new_diagnoses = first_deliveries(batch_df, clean_ids.union(quarantined_ids))
        unit_lookup = _mark_known_units(self._units_around(batch_df))
        joined_df = salted_join(
            new_diagnoses,
            unit_lookup,
            [UNIT_STAY_ID_COL],
            "left",
            detect_hot_keys(batch_df, [UNIT_STAY_ID_COL]),
            row_id=DIAGNOSIS_ID_COL,
        )
        with persisted(joined_df):
            clean_df, quarantined_df = _split_clean_and_quarantined(joined_df)
            self._clean.append(version, blocks, clean_df)
            self._quarantine.append(version, blocks, quarantined_df)

    def read(self) -> DataFrame:
        """Return each valid diagnosis with its stay ID, truncated code and a flag for arriving over a day late."""
        return self._clean.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


def _mark_known_units(unit_lookup: DataFrame) -> DataFrame:
    return unit_lookup.withColumn("known", lit(True))


def _split_clean_and_quarantined(joined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    rejection_reason = when(col("known").isNull(), "unknown_unit").when(
        ~is_non_empty(col(RAW_CODE_COL)), "empty_code"
    )
    annotated_df = joined_df.withColumns(
        {"reason": rejection_reason, CODE_COL: truncate_code(col(RAW_CODE_COL))}
    )
    clean_df = annotated_df.filter("reason IS NULL").select(
        DIAGNOSIS_ID_COL, STAY_ID_COL, CODE_COL, "late"
    )
    return clean_df, annotated_df.filter("reason IS NOT NULL").select(
        DIAGNOSIS_ID_COL, UNIT_STAY_ID_COL, RAW_CODE_COL, "reason"
    )
