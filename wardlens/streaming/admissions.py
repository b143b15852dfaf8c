"""Join the patient and diagnosis streams to aggregate the flags charted around each unit admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from wardlens.columns import (
    CHARTED_TIME_COL,
    CODE_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    RAW_CODE_COL,
    UNIT_STAY_ID_COL,
    UNIT_ADMIT_TIME_COL,
)
from wardlens.functions.codes import truncate_code
from wardlens.functions.times import hours_interval
from wardlens.operators.classify import with_flag_mask
from wardlens.operators.rollup import build_agg_exprs
from wardlens.operators.skew import salted_join
from wardlens.rules import FLAGS
from wardlens.sources.blocks import BlockTable
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import persisted
from wardlens.streaming.feeds import FeedJob, first_deliveries

_DIAGNOSIS_COLUMNS = (
    DIAGNOSIS_ID_COL,
    UNIT_STAY_ID_COL,
    CHARTED_TIME_COL,
    FLAG_MASK_COL,
)


class AdmissionFlags(FeedJob):
    """Maintains each unit stay's diagnosis count and flags within a time window around its admission.

    Either stream may lag the other by any amount. A diagnosis for a known unit stay is counted or
    dropped immediately; any other is buffered only until its admission arrives. A stream-stream join
    would instead keep every diagnosis in state indefinitely, with each unit stay's rows in one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        hours_before: int = 1,
        hours_after: int = 24,
    ) -> None:
        super().__init__(spark, output_dir)
        admit_time = col(UNIT_ADMIT_TIME_COL)
        self._in_window = col(CHARTED_TIME_COL).between(
            admit_time - hours_interval(hours_before),
            admit_time + hours_interval(hours_after),
        )
        self._early = BlockTable(
            spark, f"{output_dir}/early_diagnoses", UNIT_STAY_ID_COL
        )
        self._counted = BlockTable(
            spark, f"{output_dir}/counted_diagnoses", DIAGNOSIS_ID_COL
        )
        self._units = BlockTable(spark, f"{output_dir}/units", UNIT_STAY_ID_COL)

    def start(
        self, patients: DataFrame, diagnoses: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        admissions_df = select_required_columns(
            patients, "patient", UNIT_STAY_ID_COL, UNIT_ADMIT_TIME_COL
        ).dropna(subset=[UNIT_STAY_ID_COL])
        valid_diagnoses_df = select_required_columns(
            diagnoses,
            "diagnosis",
            DIAGNOSIS_ID_COL,
            UNIT_STAY_ID_COL,
            RAW_CODE_COL,
            CHARTED_TIME_COL,
        ).dropna(subset=[UNIT_STAY_ID_COL, CHARTED_TIME_COL])
        classified_df = with_flag_mask(
            valid_diagnoses_df.withColumn(CODE_COL, truncate_code(col(RAW_CODE_COL)))
        ).select(*_DIAGNOSIS_COLUMNS)
        events_df = classified_df.unionByName(admissions_df, allowMissingColumns=True)
        if not self._units.exists:
            empty_df = self._no_rows_of(events_df)
            self._early.create(empty_df.select(*_DIAGNOSIS_COLUMNS))
            self._counted.create(empty_df.select(DIAGNOSIS_ID_COL))
            self._units.create(_init_admission_state(empty_df))
        return self._start(events_df, every)

    def process(self, batch_df: DataFrame, version: int) -> None:
        unit_blocks = self._units.blocks_of(batch_df)
        existing_units_df = self._units.read(unit_blocks, version - 1)
        incoming_units_df = _init_admission_state(
            batch_df.filter(col(DIAGNOSIS_ID_COL).isNull())
        ).distinct()
        units_df = existing_units_df.unionByName(
            incoming_units_df.join(existing_units_df, UNIT_STAY_ID_COL, "left_anti")
        )

        diagnoses_df = (
            batch_df.dropna(subset=[DIAGNOSIS_ID_COL])
            .select(*_DIAGNOSIS_COLUMNS)
            .union(self._early.read(unit_blocks, version - 1))
        )
        admissions_df = units_df.select(
            UNIT_STAY_ID_COL, UNIT_ADMIT_TIME_COL, lit(True).alias("arrived")
        )
        joined_df = salted_join(
            diagnoses_df,
            admissions_df,
            [UNIT_STAY_ID_COL],
            "left",
            row_id=DIAGNOSIS_ID_COL,
        )
        with persisted(joined_df):
            self._early.replace(
                version,
                unit_blocks,
                joined_df.filter("arrived IS NULL").select(*_DIAGNOSIS_COLUMNS),
            )
            self._count(
                joined_df.filter(self._in_window), units_df, unit_blocks, version
            )

    def _count(
        self,
        in_window_df: DataFrame,
        units_df: DataFrame,
        unit_blocks: list[int],
        version: int,
    ) -> None:
        """Deduplicate against previously counted diagnoses, record the new ids and update the totals in ``unit_blocks``."""
        diagnosis_blocks = self._counted.blocks_of(in_window_df)
        new_diagnoses_df = first_deliveries(
            in_window_df.select(DIAGNOSIS_ID_COL, UNIT_STAY_ID_COL, FLAG_MASK_COL),
            self._counted.read(diagnosis_blocks, version - 1),
        )
        with persisted(new_diagnoses_df):
            self._counted.append(
                version, diagnosis_blocks, new_diagnoses_df.select(DIAGNOSIS_ID_COL)
            )
            deltas_df = new_diagnoses_df.selectExpr(
                UNIT_STAY_ID_COL, "1L AS diagnoses", FLAG_MASK_COL
            )
            grouped_by_unit = units_df.unionByName(
                deltas_df, allowMissingColumns=True
            ).groupBy(UNIT_STAY_ID_COL)
            agg_funcs = {
                UNIT_ADMIT_TIME_COL: F.max,
                "diagnoses": F.sum,
                FLAG_MASK_COL: bit_or,
            }
            self._units.replace(
                version, unit_blocks, grouped_by_unit.agg(*build_agg_exprs(agg_funcs))
            )

    def read(self) -> DataFrame:
        valid_units_df = self._units.read().dropna(subset=[UNIT_ADMIT_TIME_COL])
        return valid_units_df.select(
            UNIT_STAY_ID_COL, "diagnoses", FLAGS.members().alias("flags")
        )

    def waiting(self) -> DataFrame:
        """Return the buffered diagnoses whose admission has not arrived yet."""
        return self._early.read()


def _init_admission_state(admissions_df: DataFrame) -> DataFrame:
    return admissions_df.selectExpr(
        UNIT_STAY_ID_COL,
        UNIT_ADMIT_TIME_COL,
        "0L AS diagnoses",
        f"0L AS {FLAG_MASK_COL}",
    )
