"""The analysis table used by reports, studies and models, with one row per hospital stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, count, expr

from wardlens.columns import (
    ADMIT_TIME_COL,
    DISCHARGE_TIME_COL,
    FLAG_MASK_COL,
    HOSPITAL_ID_COL,
    INDICATOR_MASK_COL,
    PERSON_ID_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions import attributes
from wardlens.operators.classify import (
    CodeReader,
    cut_codes,
    full_codes,
    with_indicator_mask,
)
from wardlens.operators.rollup import (
    distinct_stay_codes,
    merge_flag_masks,
    units_with_flags,
)
from wardlens.rules import INDICATORS
from wardlens.sources.folder import read_inputs

_PASSTHROUGH_COLUMNS = (
    PERSON_ID_COL,
    HOSPITAL_ID_COL,
    "gender",
    "hospitaladmitsource",
    ADMIT_TIME_COL,
    DISCHARGE_TIME_COL,
)
_SOURCE_COLUMNS = (*_PASSTHROUGH_COLUMNS, "age", "hospitaldischargestatus")


def stay_table(
    patient: DataFrame, diagnosis: DataFrame, read: CodeReader = cut_codes
) -> DataFrame:
    """Return one row per non-null stay id with cleaned attributes, ``units``, both masks and ``burden``.

    If a stay's rows conflict, attributes come from the row with the lowest unit stay id, even if null.
    ``burden`` is the number of indicators that are set. Each attribute is aggregated separately, so
    column pruning keeps unused attributes from being read or shuffled.
    """
    stays = (
        units_with_flags(patient, diagnosis, STAY_ID_COL, *_SOURCE_COLUMNS, read=read)
        .filter(col(STAY_ID_COL).isNotNull())
        .groupBy(STAY_ID_COL)
        .agg(
            *[
                expr(f"min_by({name}, {UNIT_STAY_ID_COL}) AS {name}")
                for name in _SOURCE_COLUMNS
            ],
            count("*").alias("units"),
            merge_flag_masks(),
        )
        .select(
            STAY_ID_COL,
            *_PASSTHROUGH_COLUMNS,
            attributes.age_years(col("age")).alias("age_years"),
            attributes.died(col("hospitaldischargestatus")).alias("died"),
            attributes.stay_days(col(ADMIT_TIME_COL), col(DISCHARGE_TIME_COL)).alias(
                "stay_days"
            ),
            "units",
            FLAG_MASK_COL,
        )
    )
    return with_indicator_mask(stays).withColumn(
        "burden", bit_count(INDICATOR_MASK_COL)
    )


def with_indicator_columns(stays: DataFrame) -> DataFrame:
    """Replace the stay table's masks with 30 binary indicator columns for analysis."""
    return stays.select("*", *INDICATORS.dense()).drop(
        FLAG_MASK_COL, INDICATOR_MASK_COL
    )


def read_stay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stay table from the inputs in ``data_dir``."""
    return stay_table(*read_inputs(spark, data_dir))


def read_stay_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-null stay id and full code from the inputs in ``data_dir``."""
    return distinct_stay_codes(*read_inputs(spark, data_dir), full_codes)
