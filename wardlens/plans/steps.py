"""Individual steps of the profile job, run on a data directory to debug unexpected values.

Each function returns the input columns of a step alongside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from wardlens.columns import (
    CODE_COL,
    DIAGNOSIS_ID_COL,
    PERSON_ID_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions import codes
from wardlens.operators.classify import (
    cut_codes,
    full_codes,
    with_flag_mask,
    with_indicator_mask,
)
from wardlens.operators.rollup import stays_with_flags, merge_flag_masks
from wardlens.plans import profile
from wardlens.rules import FLAGS, INDICATORS, STANDARD, Indicator
from wardlens.sources.catalog import publish_snapshot
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.schemas import get_optional_column, select_required_columns
from wardlens.sources.workspace import new_result_dir

SINGLE_FLAG = tuple(
    i for i in STANDARD.indicators if len(i.any_of) == 1 and not i.unless
)
COMPOSITE = tuple(i for i in STANDARD.indicators if len(i.any_of) > 1)
SUPPRESSIBLE = tuple(i for i in STANDARD.indicators if i.unless)


def scan_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the patient columns used by the profile."""
    return select_required_columns(
        read_table(spark, data_dir, "patient"),
        "patient",
        UNIT_STAY_ID_COL,
        STAY_ID_COL,
        PERSON_ID_COL,
    )


def scan_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the diagnosis columns used by the profile."""
    return select_required_columns(
        read_table(spark, data_dir, "diagnosis"),
        "diagnosis",
        UNIT_STAY_ID_COL,
        RAW_CODE_COL,
    )


def filter_nonempty_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out diagnoses with a null or empty raw code."""
    return scan_diagnosis(spark, data_dir).filter(codes.is_non_empty(col(RAW_CODE_COL)))


def str_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty raw code with its first five characters."""
    return filter_nonempty_code(spark, data_dir).withColumn(
        "head", codes.cut(col(RAW_CODE_COL))
    )


def str_trim_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truncated code before and after trimming leading and trailing commas and spaces."""
    return str_truncate(spark, data_dir).withColumn(
        CODE_COL, codes.strip_separators(col("head"))
    )


def join_diagnosis_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hospital stay ID to each diagnosis that has a matching unit stay."""
    patient, diagnosis = read_inputs(spark, data_dir)
    selected_df = select_required_columns(
        diagnosis,
        "diagnosis",
        UNIT_STAY_ID_COL,
        RAW_CODE_COL,
        *get_optional_column(diagnosis, "diagnosis", DIAGNOSIS_ID_COL),
    )
    return profile.with_stay_id(selected_df, patient).drop(DIAGNOSIS_ID_COL)


def project_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty raw code with its normalized code, flags and derived indicators."""
    classified_df = with_indicator_mask(with_flag_mask(str_trim_chars(spark, data_dir)))
    return classified_df.select(
        UNIT_STAY_ID_COL,
        RAW_CODE_COL,
        CODE_COL,
        FLAGS.members().alias("flags"),
        INDICATORS.members().alias("indicators"),
    )


def _match_rules(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rules = STANDARD.of_kind(kind)
    classified_df = with_flag_mask(
        full_codes(read_table(spark, data_dir, "diagnosis"), DIAGNOSIS_ID_COL), rules
    )
    return classified_df.select(
        DIAGNOSIS_ID_COL, CODE_COL, explode(rules.flag_mask.members()).alias("flag")
    )


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match untruncated diagnosis codes against exact rules, returning one row per matched flag."""
    return _match_rules(spark, data_dir, "exact")


def match_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match untruncated diagnosis codes against range rules, returning one row per matched flag."""
    return _match_rules(spark, data_dir, "range")


def match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match untruncated diagnosis codes against list rules, returning one row per matched flag."""
    return _match_rules(spark, data_dir, "list")


def flag_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 41 flag columns (1 or null) for each distinct truncated code in the data."""
    distinct_codes_df = cut_codes(read_table(spark, data_dir, "diagnosis")).distinct()
    return with_flag_mask(distinct_codes_df).select(CODE_COL, *FLAGS.sparse())


def agg_flag_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flags by unit stay ID, including unmatched IDs (the first stage of the rollup)."""
    classified_df = with_flag_mask(
        cut_codes(read_table(spark, data_dir, "diagnosis"), UNIT_STAY_ID_COL)
    )
    return (
        classified_df.groupBy(UNIT_STAY_ID_COL)
        .agg(merge_flag_masks())
        .select(UNIT_STAY_ID_COL, *FLAGS.sparse())
    )


def join_patient_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stay-level flags onto each patient row."""
    return profile.patient_rows_with_flags(*read_inputs(spark, data_dir)).select(
        PERSON_ID_COL, STAY_ID_COL, *FLAGS.sparse()
    )


def _resolve_indicators(
    spark: SparkSession, data_dir: str, indicators: tuple[Indicator, ...]
) -> DataFrame:
    input_mask = FLAGS.bits(
        *[
            flag
            for indicator in indicators
            for flag in indicator.any_of + indicator.unless
        ]
    )
    return with_indicator_mask(stays_with_flags(*read_inputs(spark, data_dir))).select(
        STAY_ID_COL,
        FLAGS.at(f"{FLAGS.column} & {input_mask}L").members().alias("flags"),
        *INDICATORS.dense(*[indicator.name for indicator in indicators]),
    )


def flag_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's 25 single-flag indicators with their input flags."""
    return _resolve_indicators(spark, data_dir, SINGLE_FLAG)


def flag_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's three composite indicators with their input flags."""
    return _resolve_indicators(spark, data_dir, COMPOSITE)


def flag_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's two suppressible indicators with their mild and severe input flags."""
    return _resolve_indicators(spark, data_dir, SUPPRESSIBLE)


def sort_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort patient rows by stay ID, nulls last, to match the profile's order."""
    return profile.order_by_stay_id(scan_patient(spark, data_dir))


def sink_materialize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "stay_flags",
) -> DataFrame:
    """Publish the flags of each coded stay as a named snapshot, so that SQL users can query them."""
    flags_df = profile.stay_flags(*read_inputs(spark, data_dir))
    return publish_snapshot(
        flags_df, name, output_dir or new_result_dir(spark, "stay-flags")
    )
