"""Ingest additional diagnoses that hospitals export as raw CSV lines.

Spark's CSV reader tolerates stray quotes, but such lines must be rejected. Each line is instead
validated against a strict CSV grammar and assigned a status, so none is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    when,
)

from wardlens.columns import (
    DIAGNOSIS_ID_COL,
    PRIORITY_COL,
    RAW_CODE_COL,
    UNIT_STAY_ID_COL,
    DIAGNOSIS_TEXT_COL,
)
from wardlens.functions.codes import is_full_match, is_non_empty
from wardlens.operators.skew import salted_join
from wardlens.sources.schemas import SCHEMAS, select_required_columns
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import checkpoint

FIELDS = {
    name: SCHEMAS["diagnosis"][name]
    for name in (
        DIAGNOSIS_ID_COL,
        UNIT_STAY_ID_COL,
        "diagnosisoffset",
        RAW_CODE_COL,
        DIAGNOSIS_TEXT_COL,
        PRIORITY_COL,
    )
}
REJECTED_STATUSES = ("malformed", "bad_number")

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def _is_bad_number(field_name: str) -> Column:
    raw_value = col(field_name)
    return raw_value.isNotNull() & ~(
        is_full_match(raw_value, "-?[0-9]+")
        & raw_value.try_cast(FIELDS[field_name]).isNotNull()
    )


def parse_lines(diagnosis_export: DataFrame) -> DataFrame:
    """Parse each line into typed fields, or set ``problem`` to the reason it cannot be parsed."""
    lines_df = select_required_columns(
        diagnosis_export, "diagnosis_export", "lineid", "sourcefile", "rawline"
    )
    raw_line = col("rawline")
    terminated_line = concat(raw_line, lit(","))
    is_well_formed = is_full_match(
        terminated_line, f"(?:(?:{_FIELD_PATTERN}),){{{len(FIELDS)}}}"
    )
    split_df = lines_df.withColumn(
        "fields",
        when(
            is_well_formed,
            regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1),
        ),
    )
    unquoted_df = split_df.withColumns(
        {name: _unquote(col("fields")[index]) for index, name in enumerate(FIELDS)}
    )

    bad_number_checks = array(
        *[
            _is_bad_number(name)
            for name, data_type in FIELDS.items()
            if data_type != "string"
        ]
    )
    parse_error = (
        when(~is_non_empty(raw_line), "blank")
        .when(raw_line == ",".join(FIELDS), "header")
        .when(col("fields").isNull(), "malformed")
        .when(
            col(DIAGNOSIS_ID_COL).isNull() | array_contains(bad_number_checks, True),
            "bad_number",
        )
    )
    typed_cols = [
        when(col("problem").isNull(), col(name).try_cast(data_type)).alias(name)
        for name, data_type in FIELDS.items()
    ]
    return unquoted_df.withColumn("problem", parse_error).select(
        *lines_df.columns, "problem", *typed_cols
    )


def import_lines(diagnosis_export: DataFrame, output_dir: str) -> DataFrame:
    """Import all lines received so far, and return each line's ``status`` and typed fields.

    Valid lines are deduplicated by diagnosis id: the first is marked 'loaded' and the rest 'repeat'.
    Loaded rows are written to ``<output_dir>/loaded`` and rejected lines to ``<output_dir>/quarantine``.
    Both tables are fully overwritten, so reruns are idempotent.
    """
    is_rejected = col("problem").isin(*REJECTED_STATUSES)
    parsed_df = checkpoint(
        parse_lines(diagnosis_export).withColumn(
            "rawline", when(is_rejected, col("rawline"))
        )
    )
    quarantine_df = parsed_df.filter(is_rejected).selectExpr(
        "lineid", "sourcefile", "rawline", "problem AS reason"
    )
    overwrite_table(quarantine_df, f"{output_dir}/quarantine")

    duplicate_ids_df = (
        parsed_df.filter(col("problem").isNull())
        .groupBy(DIAGNOSIS_ID_COL)
        .agg(F.min("lineid").alias("first_line"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    status = coalesce(
        "problem", when(col("lineid") > col("first_line"), "repeat"), lit("loaded")
    )
    joined_df = salted_join(
        parsed_df, duplicate_ids_df, [DIAGNOSIS_ID_COL], "left", row_id="lineid"
    )
    result_df = checkpoint(joined_df.select("lineid", status.alias("status"), *FIELDS))
    overwrite_table(
        result_df.filter(col("status") == "loaded").drop("status"),
        f"{output_dir}/loaded",
    )
    return result_df
