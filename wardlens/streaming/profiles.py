"""Per-stay profiles updated incrementally from a stream of diagnoses or corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or
from pyspark.sql.streaming import StreamingQuery

from wardlens.columns import FLAG_MASK_COL, STAY_ID_COL, UNIT_STAY_ID_COL
from wardlens.maintenance.corrections import IncrementalProfile
from wardlens.operators.classify import extract_flagged_codes, select_indicators
from wardlens.operators.rollup import roll_up, distinct_stay_ids, merge_flag_masks
from wardlens.sources.blocks import BlockTable
from wardlens.streaming.feeds import FeedJob, UnitLookupFeedJob


class LiveProfile(UnitLookupFeedJob):
    """Maintains one row of indicators per stay, upserting the stays flagged in each micro-batch.

    The flag mask is stored with the indicators. Merging masks by bitwise OR is commutative and
    idempotent, so out-of-order, late and duplicate records need no additional state.
    """

    def __init__(self, patient: DataFrame, folder: str) -> None:
        super().__init__(patient, folder)
        self._profile = BlockTable(self.spark, f"{folder}/profile", STAY_ID_COL)

    def start(self, diagnoses: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._profile.exists:
            initial_masks = distinct_stay_ids(self._patient).selectExpr(
                STAY_ID_COL, f"0L AS {FLAG_MASK_COL}"
            )
            self._profile.create(
                select_indicators(initial_masks, STAY_ID_COL, FLAG_MASK_COL)
            )
        return self._start(
            extract_flagged_codes(diagnoses).select(UNIT_STAY_ID_COL, FLAG_MASK_COL),
            every,
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        batch_masks = roll_up(batch_df, self._units_around(batch_df), flag_mask=bit_or)
        with self._profile.touched_by(batch_masks) as blocks:
            existing_masks = self._profile.read(blocks, version - 1).select(
                STAY_ID_COL, FLAG_MASK_COL
            )
            merged_masks = (
                existing_masks.unionByName(batch_masks)
                .groupBy(STAY_ID_COL)
                .agg(merge_flag_masks())
            )
            self._profile.replace(
                version,
                blocks,
                select_indicators(merged_masks, STAY_ID_COL, FLAG_MASK_COL),
            )

    def read(self) -> DataFrame:
        return self._profile.read().drop(FLAG_MASK_COL)


class LiveCorrections(FeedJob):
    """Applies each micro-batch of corrections to an ``IncrementalProfile``, so indicators can also revert to 0."""

    def __init__(self, patient: DataFrame, diagnosis: DataFrame, folder: str) -> None:
        super().__init__(patient.sparkSession, folder)
        self._diagnosis = diagnosis
        self._profile = IncrementalProfile(patient, folder)

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        self._profile.create(self._diagnosis)
        return self._start(changes, every)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._profile.apply(batch_df)

    def read(self) -> DataFrame:
        return self._profile.read()

    def _check_progress(self) -> None:
        """Skip checkpoint validation: corrections are idempotent, so the job can resume from any stored profile."""
