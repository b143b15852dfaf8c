"""Extract codes from raw diagnoses and map them to flags. None of these transformations shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, posexplode, trim, when

from wardlens.columns import (
    CODE_COL,
    FLAG_MASK_COL,
    INDICATOR_MASK_COL,
    RAW_CODE_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions import codes
from wardlens.operators.spans import with_span_mask
from wardlens.rules import STANDARD, RuleSet
from wardlens.sources.schemas import select_required_columns

CodeReader = Callable[..., DataFrame]


def cut_codes(diagnosis: DataFrame, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and the truncated code of each diagnosis with a non-empty raw code field."""
    coded_diagnoses = select_required_columns(
        diagnosis, "diagnosis", *keep, RAW_CODE_COL
    ).filter(codes.is_non_empty(col(RAW_CODE_COL)))
    return coded_diagnoses.select(
        *keep, codes.truncate_code(col(RAW_CODE_COL)).alias(CODE_COL)
    )


def tokenize_codes(diagnosis: DataFrame, *keep: str) -> DataFrame:
    """Explode the raw code field into one row per trimmed, non-empty ``token``, with its ``token_number``."""
    return (
        select_required_columns(diagnosis, "diagnosis", *keep, RAW_CODE_COL)
        .select(
            *keep,
            posexplode(codes.pieces(col(RAW_CODE_COL))).alias("position", "piece"),
        )
        .selectExpr(*keep, "position + 1 AS token_number", "trim(piece) AS token")
        .filter(col("token") != "")
    )


def full_codes(diagnosis: DataFrame, *keep: str) -> DataFrame:
    """Return one row per well-formed code in the raw code field, untruncated, with the ``keep`` columns."""
    tokens = tokenize_codes(diagnosis, *keep).filter(codes.is_full_code(col("token")))
    return tokens.select(*keep, codes.rule_spelling(col("token")).alias(CODE_COL))


def extract_truncated_and_full_codes(diagnosis: DataFrame, *keep: str) -> DataFrame:
    """Return the rows of both ``cut_codes`` and ``full_codes`` in a single scan, marked as ``cut`` or ``full``."""
    raw_code = col(RAW_CODE_COL)
    token = trim("piece")
    candidate_codes = concat(
        array(codes.truncate_code(raw_code)), codes.pieces(raw_code)
    )
    return (
        select_required_columns(diagnosis, "diagnosis", *keep, RAW_CODE_COL)
        .filter(codes.is_non_empty(raw_code))
        .select(*keep, posexplode(candidate_codes).alias("position", "piece"))
        .selectExpr(*keep, "piece", "position = 0 AS cut", "position > 0 AS full")
        .filter(col("cut") | codes.is_full_code(token))
        .withColumn(
            CODE_COL,
            when(col("cut"), col("piece")).otherwise(codes.rule_spelling(token)),
        )
        .drop("piece")
    )


def with_flag_mask(df: DataFrame, rules: RuleSet = STANDARD) -> DataFrame:
    """Add a bitmask of the flags that match each row's ``code``, or 0 if none match."""
    spans = [
        (low, high, rules.flag_mask.bits(rule.flag))
        for rule in rules.rules
        for low, high in rule.spans
    ]
    return with_span_mask(df, CODE_COL, spans, FLAG_MASK_COL)


def extract_flagged_codes(
    diagnosis: DataFrame,
    *keep: str,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """Return the unit stay id, ``keep`` columns, code and flag mask for codes that match at least one flag."""
    return with_flag_mask(read(diagnosis, UNIT_STAY_ID_COL, *keep), rules).filter(
        col(FLAG_MASK_COL) != 0
    )


def with_indicator_mask(df: DataFrame, rules: RuleSet = STANDARD) -> DataFrame:
    """Add the indicator mask by applying composite rules and severity suppression to the flag mask."""
    return df.withColumn(INDICATOR_MASK_COL, rules.resolve())


def select_indicators(
    df: DataFrame, *keep: str, rules: RuleSet = STANDARD
) -> DataFrame:
    """Select the ``keep`` columns and one 0/1 column per indicator. ``df`` must have a flag mask."""
    return with_indicator_mask(df, rules).select(*keep, *rules.indicator_mask.dense())
