"""Data quality checks for the input tables and diagnosis attrition reporting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    inline,
    lit,
    to_date,
    trim,
    when,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    CHARTED_TIME_COL,
    CODE_COL,
    DIAGNOSIS_ID_COL,
    DISCHARGE_TIME_COL,
    FLAG_MASK_COL,
    HOSPITAL_ID_COL,
    LOADED_TIME_COL,
    PERSON_ID_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions import codes
from wardlens.functions.times import is_late_arriving
from wardlens.operators.classify import full_codes, with_flag_mask
from wardlens.operators.skew import salted_join
from wardlens.sources.schemas import select_required_columns


def _summarize_checks(
    counts_df: DataFrame,
    checked_overrides: Mapping[str, str] | None = None,
    **failed_exprs: str,
) -> DataFrame:
    """Sum checked and failed row counts over all groups, returning one row per check.

    ``failed_exprs`` maps each check to a SQL expression for a group's failed row count. The checked
    row count defaults to column ``n`` unless specified in ``checked_overrides``.
    """
    checked_exprs = dict.fromkeys(failed_exprs, "n") | dict(checked_overrides or {})
    checks_sql = ", ".join(
        f"('{name}' AS check_name, coalesce(sum({checked_exprs[name]}), 0L) AS checked, coalesce(sum({failed_expr}), 0L) AS failed)"
        for name, failed_expr in failed_exprs.items()
    )
    return counts_df.agg(expr(f"array({checks_sql}) AS checks")).select(
        inline("checks")
    )


def build_validation_report(
    patient: DataFrame, diagnosis: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Report checked and failed row counts for eleven checks on keys, referential integrity and timestamps.

    Raises ``InputError`` if a required column is missing or has an incompatible type. Rows are
    aggregated by key before joining to avoid skew from hot keys.
    """
    units_df = select_required_columns(
        patient,
        "patient",
        UNIT_STAY_ID_COL,
        STAY_ID_COL,
        PERSON_ID_COL,
        HOSPITAL_ID_COL,
        ADMIT_TIME_COL,
        DISCHARGE_TIME_COL,
    )
    diagnoses_df = select_required_columns(
        diagnosis,
        "diagnosis",
        DIAGNOSIS_ID_COL,
        UNIT_STAY_ID_COL,
        RAW_CODE_COL,
        CHARTED_TIME_COL,
        LOADED_TIME_COL,
    )
    hospitals_df = select_required_columns(
        hospital, "hospital", HOSPITAL_ID_COL
    ).withColumn("known", lit(True))
    row_count = count("*").alias("n")

    per_stay_df = units_df.groupBy(STAY_ID_COL).agg(
        row_count,
        count(PERSON_ID_COL).alias("with_person"),
        count_if(col(DISCHARGE_TIME_COL) < col(ADMIT_TIME_COL)).alias("negative"),
        (F.min(PERSON_ID_COL) < F.max(PERSON_ID_COL)).alias("mixed"),
    )
    per_hospital_df = (
        units_df.groupBy(HOSPITAL_ID_COL)
        .agg(row_count)
        .join(hospitals_df, HOSPITAL_ID_COL, "left")
    )
    diagnosis_counts_df = diagnoses_df.groupBy(UNIT_STAY_ID_COL).agg(
        row_count,
        count_if(~codes.is_non_empty(col(RAW_CODE_COL))).alias("empty"),
        count_if(is_late_arriving()).alias("late"),
    )
    per_unit_df = diagnosis_counts_df.join(
        units_df.selectExpr(UNIT_STAY_ID_COL, "1 AS known"), UNIT_STAY_ID_COL, "full"
    )

    reports = [
        _summarize_checks(
            per_stay_df,
            null_stay_id=f"if({STAY_ID_COL} IS NULL, n, 0)",
            null_person_id="n - with_person",
            negative_stay="negative",
            mixed_person_stay=f"if({STAY_ID_COL} IS NOT NULL AND mixed, n, 0)",
        ),
        _summarize_checks(
            per_hospital_df,
            unknown_hospital=f"if({HOSPITAL_ID_COL} IS NOT NULL AND known IS NULL, n, 0)",
        ),
        _summarize_checks(
            diagnoses_df.groupBy(DIAGNOSIS_ID_COL).agg(row_count), repeated_row="n - 1"
        ),
        _summarize_checks(
            per_unit_df,
            {"no_diagnosis": "known"},
            no_diagnosis="if(n IS NULL, known, 0)",
            null_unit=f"if({UNIT_STAY_ID_COL} IS NULL, n, 0)",
            unknown_unit=f"if({UNIT_STAY_ID_COL} IS NOT NULL AND known IS NULL, n, 0)",
            empty_code="empty",
            late_load="late",
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _units(patient: DataFrame) -> DataFrame:
    return select_required_columns(
        patient, "patient", UNIT_STAY_ID_COL, STAY_ID_COL, HOSPITAL_ID_COL
    ).withColumn("known", lit(True))


def _unusable_reason() -> Column:
    return (
        when(col("known").isNull(), "unknown_unit")
        .when(~codes.is_non_empty(col(RAW_CODE_COL)), "empty_code")
        .when(col(STAY_ID_COL).isNull(), "null_stay")
    )


def find_unusable_diagnoses(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Return diagnosis rows that cannot contribute to any stay's profile, with the reason in ``outcome``."""
    diagnoses_df = select_required_columns(
        diagnosis, "diagnosis", DIAGNOSIS_ID_COL, UNIT_STAY_ID_COL, RAW_CODE_COL
    )
    joined_df = salted_join(
        diagnoses_df,
        _units(patient),
        [UNIT_STAY_ID_COL],
        "left",
        row_id=DIAGNOSIS_ID_COL,
    )
    outcomes_df = joined_df.select(
        DIAGNOSIS_ID_COL,
        UNIT_STAY_ID_COL,
        HOSPITAL_ID_COL,
        RAW_CODE_COL,
        _unusable_reason().alias("outcome"),
    )
    return outcomes_df.filter(col("outcome").isNotNull())


def compute_attrition(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Count all diagnosis rows by hospital and by outcome in the profiling pipeline.

    A usable row is 'flagged' if its truncated code sets a flag, 'lost_by_cut' if only a full code
    would, or else 'no_rule'. Each distinct code field is classified only once per hospital.
    """
    group_cols = [HOSPITAL_ID_COL, "unusable", RAW_CODE_COL]
    field_counts_df = (
        select_required_columns(diagnosis, "diagnosis", UNIT_STAY_ID_COL, RAW_CODE_COL)
        .groupBy(UNIT_STAY_ID_COL, RAW_CODE_COL)
        .agg(count("*").alias("n"))
        .join(_units(patient), UNIT_STAY_ID_COL, "left")
        .withColumn("unusable", _unusable_reason())
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"))
    )
    token = trim("piece")
    tokens_df = (
        with_flag_mask(
            field_counts_df.withColumn(CODE_COL, codes.truncate_code(col(RAW_CODE_COL)))
        )
        .select(*group_cols, "n", (col(FLAG_MASK_COL) != 0).alias("by_cut"))
        .withColumn("piece", explode_outer(codes.pieces(col(RAW_CODE_COL))))
        .withColumn(
            CODE_COL, when(codes.is_full_code(token), codes.rule_spelling(token))
        )
    )
    match_outcome = (
        when(col("by_cut"), "flagged")
        .when(col("by_full"), "lost_by_cut")
        .otherwise("no_rule")
    )
    return (
        with_flag_mask(tokens_df)
        .groupBy(*group_cols, "n", "by_cut")
        .agg(bool_or(col(FLAG_MASK_COL) != 0).alias("by_full"))
        .groupBy(HOSPITAL_ID_COL, coalesce("unusable", match_outcome).alias("outcome"))
        .agg(F.sum("n").alias("diagnosis_rows"))
    )


def audit_code_validity(diagnosis: DataFrame, code_dictionary: DataFrame) -> DataFrame:
    """Count diagnoses by full code and its validity status in the dictionary on the charted date."""
    day = col("day")
    daily_counts_df = (
        full_codes(diagnosis, DIAGNOSIS_ID_COL, CHARTED_TIME_COL)
        .groupBy(CODE_COL, to_date(CHARTED_TIME_COL).alias("day"))
        .agg(count_distinct(DIAGNOSIS_ID_COL).alias("diagnoses"))
    )
    dictionary_df = select_required_columns(
        code_dictionary, "code_dictionary", CODE_COL, "validfrom", "validto"
    )
    status = (
        when(col("listed").isNull(), "unknown")
        .when(day.isNull(), "undated")
        .when(day < col("validfrom"), "premature")
        .when(day > col("validto"), "retired")
        .otherwise("valid")
    )
    return (
        daily_counts_df.join(
            dictionary_df.withColumn("listed", lit(True)), CODE_COL, "left"
        )
        .groupBy(CODE_COL, status.alias("status"))
        .agg(
            F.sum("diagnoses").alias("diagnoses"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
