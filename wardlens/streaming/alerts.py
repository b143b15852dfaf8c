"""Emit an alert on the first occurrence of each flag in a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from wardlens.columns import (
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.operators.classify import extract_flagged_codes
from wardlens.operators.rollup import roll_up
from wardlens.rules import FLAGS
from wardlens.sources.blocks import BlockTable
from wardlens.streaming.feeds import UnitLookupFeedJob


class FlagAlerts(UnitLookupFeedJob):
    """Logs one alert per stay and flag, with the lowest matching diagnosis id from the first batch that raises it.

    The append-only log also serves as deduplication state: alerts are never repeated, updated or retracted.
    """

    def __init__(self, patient: DataFrame, output_dir: str) -> None:
        super().__init__(patient, output_dir)
        self._log = BlockTable(self.spark, f"{output_dir}/alerts", STAY_ID_COL)

    def start(self, diagnoses: DataFrame, every: str | None = None) -> StreamingQuery:
        flagged_df = extract_flagged_codes(diagnoses, DIAGNOSIS_ID_COL).select(
            UNIT_STAY_ID_COL, DIAGNOSIS_ID_COL, FLAG_MASK_COL
        )
        self._log.create(_build_alerts(self._no_rows_of(flagged_df), self._patient))
        return self._start(flagged_df, every)

    def process(self, batch_df: DataFrame, version: int) -> None:
        alerts_df = _build_alerts(batch_df, self._units_around(batch_df))
        with self._log.touched_by(alerts_df) as blocks:
            new_alerts_df = alerts_df.join(
                self._log.read(blocks, version - 1), [STAY_ID_COL, "flag"], "left_anti"
            )
            self._log.append(version, blocks, new_alerts_df)

    def read(self) -> DataFrame:
        return self._log.read()


def _build_alerts(flagged_df: DataFrame, units_df: DataFrame) -> DataFrame:
    return (
        roll_up(flagged_df, units_df, by=[FLAG_MASK_COL], diagnosisid=F.min)
        .withColumn("flag", explode(FLAGS.members()))
        .groupBy(STAY_ID_COL, "flag")
        .agg(F.min(DIAGNOSIS_ID_COL).alias(DIAGNOSIS_ID_COL))
    )
