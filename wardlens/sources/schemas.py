"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlens.columns import (
    HOSPITAL_ID_COL,
    PERSON_ID_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)

SCHEMAS = {
    "patient": {
        "patientunitstayid": "bigint",
        "patienthealthsystemstayid": "bigint",
        "uniquepid": "string",
        "hospitalid": "bigint",
        "gender": "string",
        "age": "string",
        "hospitaladmitsource": "string",
        "hospitaladmittime": "timestamp_ntz",
        "hospitaldischargetime": "timestamp_ntz",
        "hospitaldischargestatus": "string",
        "unittype": "string",
        "unitvisitnumber": "int",
        "unitadmittime": "timestamp_ntz",
    },
    "diagnosis": {
        "diagnosisid": "bigint",
        "patientunitstayid": "bigint",
        "icd9code": "string",
        "diagnosisstring": "string",
        "diagnosispriority": "string",
        "activeupondischarge": "boolean",
        "diagnosisoffset": "int",
        "chartedtime": "timestamp_ntz",
        "loadedtime": "timestamp_ntz",
    },
    "diagnosis_change": {
        "changeid": "bigint",
        "diagnosisid": "bigint",
        "changetype": "string",
        "patientunitstayid": "bigint",
        "icd9code": "string",
        "diagnosispriority": "string",
        "changedtime": "timestamp_ntz",
        "loadedtime": "timestamp_ntz",
    },
    "diagnosis_export": {
        "lineid": "bigint",
        "sourcefile": "string",
        "rawline": "string",
    },
    "billing_claim": {
        "claimid": "bigint",
        "patienthealthsystemstayid": "bigint",
        "drg": "int",
        "billedcodes": "array<string>",
        "totalcharges": "decimal(12,2)",
        "billedtime": "timestamp_ntz",
    },
    "person_link": {"linkid": "bigint", "uniquepid": "string", "otherpid": "string"},
    "hospital": {
        "hospitalid": "bigint",
        "numbedscategory": "string",
        "teachingstatus": "boolean",
        "hospitalregion": "string",
    },
    "code_dictionary": {
        "code": "string",
        "parentcode": "string",
        "title": "string",
        "validfrom": "date",
        "validto": "date",
        "newcodes": "array<string>",
    },
    "code_rule": {
        "ruleid": "bigint",
        "ruleset": "string",
        "flag": "string",
        "kind": "string",
        "lowcode": "string",
        "highcode": "string",
        "codelist": "array<string>",
    },
    "indicator_rule": {
        "entryid": "bigint",
        "ruleset": "string",
        "indicatorname": "string",
        "flag": "string",
        "effect": "string",
    },
    "indicator_setting": {
        "indicatorname": "string",
        "weight": "int",
        "chronic": "boolean",
        "drgscreen": "array<struct<lowdrg:int,highdrg:int>>",
    },
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_STRING_TYPES = {"string", "varchar", "char"}
_ID_COLUMNS = {PERSON_ID_COL, STAY_ID_COL, UNIT_STAY_ID_COL, HOSPITAL_ID_COL}


class InputError(ValueError):
    """Raised when an input or required column is missing, or a column has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string, for readers that must not infer the schema."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def _get_type_family(data_type: str) -> str:
    """Map a data type to a label shared by all compatible types."""
    base_type = data_type.replace("(", " ").split()[0]
    if base_type in _INTEGER_TYPES or (
        base_type == "decimal" and data_type.endswith(",0)")
    ):
        return "a whole number"
    if base_type in ("decimal", "double", "float"):
        return "an amount"
    if base_type in _STRING_TYPES:
        return "text"
    return "a timestamp" if base_type.startswith("timestamp") else data_type.lower()


def select_required_columns(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Validate and select ``columns``, matching names case-insensitively and aliasing them to lowercase.

    Raises ``InputError`` listing every column that is missing, ambiguous or of an incompatible type.
    Codes must be strings, because numeric types drop leading and trailing zeros. Ids may be integers
    or strings and keep their type. String collations are removed so that comparisons use byte order.
    """
    select_exprs, errors = [], []
    input_dtypes = df.dtypes
    for name in dict.fromkeys(columns):
        matches = [
            (source_name, data_type)
            for source_name, data_type in input_dtypes
            if source_name.lower() == name
        ]
        if len(matches) != 1:
            errors.append(f"column {name} is {'ambiguous' if matches else 'missing'}")
            continue
        (source_name, actual_type), expected_type = matches[0], SCHEMAS[table][name]
        allowed_families = (
            ["a whole number", "text"]
            if name in _ID_COLUMNS
            else [_get_type_family(expected_type)]
        )
        if _get_type_family(actual_type) not in allowed_families:
            errors.append(
                f"column {name} must be {' or '.join(allowed_families)}, not {actual_type}"
            )
        target_type = {"text": "string", "a timestamp": "timestamp_ntz"}.get(
            _get_type_family(actual_type), actual_type
        )
        select_exprs.append(
            f"`{source_name}` AS {name}"
            if target_type == actual_type
            else f"cast(`{source_name}` AS {target_type}) AS {name}"
        )
    if errors:
        raise InputError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def get_optional_column(df: DataFrame, table: str, column: str) -> list[str]:
    """Return ``[column]`` if it passes ``select_required_columns`` validation, otherwise an empty list."""
    try:
        return select_required_columns(df, table, column).columns
    except InputError:
        return []
