"""The standard profile: raw diagnoses to codes, codes to flags, flags to indicators.

All diagnoses are included regardless of priority or how the stay was billed, so the reason
for an admission can appear as a comorbidity. ``wardlens.plans.variants`` has stricter profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from wardlens.columns import (
    CODE_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    PERSON_ID_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.operators.classify import (
    CodeReader,
    cut_codes,
    extract_flagged_codes,
    select_indicators,
    with_flag_mask,
)
from wardlens.operators.rollup import roll_up, stays_with_flags
from wardlens.operators.skew import salted_join
from wardlens.rules import STANDARD, RuleSet
from wardlens.sources.schemas import get_optional_column, select_required_columns


def with_stay_id(df: DataFrame, patient: DataFrame) -> DataFrame:
    """Add the nullable stay id by joining to ``patient`` on unit stay id, dropping unmatched rows."""
    row_id = DIAGNOSIS_ID_COL if DIAGNOSIS_ID_COL in df.columns else None
    return salted_join(
        df,
        select_required_columns(patient, "patient", UNIT_STAY_ID_COL, STAY_ID_COL),
        [UNIT_STAY_ID_COL],
        row_id=row_id,
    )


def stay_codes(
    patient: DataFrame, diagnosis: DataFrame, read: CodeReader = cut_codes
) -> DataFrame:
    """Return the stay id and normalised code of every usable diagnosis, including duplicates."""
    codes = read(
        diagnosis,
        UNIT_STAY_ID_COL,
        *get_optional_column(diagnosis, "diagnosis", DIAGNOSIS_ID_COL),
    )
    return with_stay_id(codes, patient).select(
        STAY_ID_COL, col(CODE_COL).alias(RAW_CODE_COL)
    )


def code_flags(codes: DataFrame, rules: RuleSet = STANDARD) -> DataFrame:
    """Add one column per flag to the output of ``stay_codes``: 1 if the code sets the flag, otherwise null."""
    classified = with_flag_mask(codes.withColumn(CODE_COL, col(RAW_CODE_COL)), rules)
    return classified.select(*codes.columns, *rules.flag_mask.sparse())


def stay_flags(
    patient: DataFrame,
    diagnosis: DataFrame,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """Return the flags of each stay with a usable diagnosis, before composites and suppression are applied.

    Diagnoses from all unit stays without a stay id are aggregated into one row with a null id.
    """
    classified = with_flag_mask(read(diagnosis, UNIT_STAY_ID_COL), rules)
    return roll_up(classified, patient, keep_null=True, flag_mask=bit_or).select(
        STAY_ID_COL, *rules.flag_mask.sparse()
    )


def patient_rows_with_flags(
    patient: DataFrame,
    diagnosis: DataFrame,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """Return each patient row's unit stay, person and stay ids, with the stay-level flag mask or null."""
    spine = select_required_columns(
        patient, "patient", UNIT_STAY_ID_COL, PERSON_ID_COL, STAY_ID_COL
    )
    stay_masks = roll_up(
        extract_flagged_codes(diagnosis, read=read, rules=rules),
        patient,
        flag_mask=bit_or,
    )
    return salted_join(
        spine, stay_masks, [STAY_ID_COL], "left", row_id=UNIT_STAY_ID_COL
    ).select(UNIT_STAY_ID_COL, PERSON_ID_COL, STAY_ID_COL, FLAG_MASK_COL)


def comorbidity_profile(
    patient: DataFrame,
    diagnosis: DataFrame,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """Return the person id, stay id and stay-level 0/1 indicators for every patient row.

    A stay with three unit stays produces three identical rows. Rows without a stay id or without
    codes get all zeros. The output is unordered; see ``build_sorted_profile``.
    """
    return select_indicators(
        patient_rows_with_flags(patient, diagnosis, read, rules),
        PERSON_ID_COL,
        STAY_ID_COL,
        rules=rules,
    )


def stay_indicators(
    patient: DataFrame,
    diagnosis: DataFrame,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """The indicators of ``comorbidity_profile`` with one row per non-null stay id."""
    return select_indicators(
        stays_with_flags(patient, diagnosis, read, rules), STAY_ID_COL, rules=rules
    )


def order_by_stay_id(df: DataFrame, then_by: str = UNIT_STAY_ID_COL) -> DataFrame:
    """Sort by stay id, nulls last. The ``then_by`` tiebreaker lets a hot key span several partitions."""
    return df.orderBy(col(STAY_ID_COL).asc_nulls_last(), then_by)


def build_sorted_profile(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """``comorbidity_profile`` in stay order. Rows are sorted while their flags are still one number."""
    return select_indicators(
        order_by_stay_id(patient_rows_with_flags(patient, diagnosis)),
        PERSON_ID_COL,
        STAY_ID_COL,
    )
