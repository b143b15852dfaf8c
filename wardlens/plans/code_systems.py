"""Lookups and profiles for full (untruncated) codes, billed codes and ICD-10 codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    explode,
    explode_outer,
    when,
)

from wardlens.columns import (
    CODE_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions import codes
from wardlens.functions.masks import Bitmask
from wardlens.operators.classify import (
    tokenize_codes,
    extract_flagged_codes,
    full_codes,
    select_indicators,
    with_flag_mask,
)
from wardlens.operators.rollup import (
    get_final_claims,
    roll_up,
    distinct_stay_ids,
    merge_flag_masks,
)
from wardlens.operators.skew import dimension_join
from wardlens.operators.spans import with_span_mask
from wardlens.rules import STANDARD, RuleSet
from wardlens.rules.model import RULE_KINDS
from wardlens.sources.schemas import select_required_columns


def classify_tokens(diagnosis: DataFrame) -> DataFrame:
    """Return each token of each diagnosis's code field, with its code system and its full code, if any."""
    distinct_diagnoses = (
        select_required_columns(diagnosis, "diagnosis", DIAGNOSIS_ID_COL, RAW_CODE_COL)
        .filter(codes.is_non_empty(col(RAW_CODE_COL)))
        .distinct()
    )
    token = col("token")
    return (
        tokenize_codes(distinct_diagnoses, DIAGNOSIS_ID_COL)
        .withColumn("kind", codes.detect_code_system(token))
        .withColumn(
            CODE_COL,
            when(col("kind").isin("numeric", "v_code"), codes.rule_spelling(token)),
        )
    )


def build_full_code_lookup(
    diagnosis: DataFrame, rules: RuleSet = STANDARD
) -> DataFrame:
    """Return each full code in use with its diagnosis count, its flags and the kinds of rule it matches."""
    kind_mask = Bitmask("kind_mask", RULE_KINDS)
    spans = [
        (low, high, kind_mask.bits(rule.kind))
        for rule in rules.rules
        for low, high in rule.spans
    ]
    code_counts = (
        full_codes(diagnosis, DIAGNOSIS_ID_COL)
        .groupBy(CODE_COL)
        .agg(count_distinct(DIAGNOSIS_ID_COL).alias("diagnoses"))
    )
    return with_span_mask(
        with_flag_mask(code_counts, rules), CODE_COL, spans, kind_mask.column
    ).select(
        CODE_COL,
        "diagnoses",
        rules.flag_mask.members().alias("flags"),
        *[kind_mask.has_any(kind).alias(f"by_{kind}") for kind in RULE_KINDS],
    )


def billed_stays_with_flags(patient: DataFrame, billing_claim: DataFrame) -> DataFrame:
    """Return each stay in ``patient`` that has a claim, with the id and flag mask of its final claim."""
    claims = get_final_claims(billing_claim, "billedcodes").join(
        distinct_stay_ids(patient), STAY_ID_COL
    )
    billed_codes = claims.select(
        STAY_ID_COL, "claimid", explode_outer("billedcodes").alias("element")
    )
    classified = with_flag_mask(
        billed_codes.withColumn(CODE_COL, codes.normalize_billed_code(col("element")))
    )
    return classified.groupBy(STAY_ID_COL, "claimid").agg(merge_flag_masks())


def build_claims_profile(patient: DataFrame, billing_claim: DataFrame) -> DataFrame:
    """Profile each billed stay from the codes on its final claim instead of its charted diagnoses."""
    return select_indicators(
        billed_stays_with_flags(patient, billing_claim), STAY_ID_COL, "claimid"
    )


def build_crosswalk_profile(
    patient: DataFrame, diagnosis: DataFrame, code_dictionary: DataFrame
) -> DataFrame:
    """Profile each stay from full codes, using a crosswalk to translate diagnoses that have none.

    Such a diagnosis maps to every dictionary code that lists one of its tokens as an ICD-10
    equivalent. ``translated`` counts the stay's diagnoses that matched the crosswalk.
    """
    dictionary = with_flag_mask(
        select_required_columns(
            code_dictionary, "code_dictionary", CODE_COL, "newcodes"
        )
    )
    # Aggregate to one row per ICD-10 code so the many-to-many mapping cannot duplicate diagnoses.
    crosswalk = (
        dictionary.withColumn("token", explode("newcodes"))
        .groupBy("token")
        .agg(merge_flag_masks())
    )

    diagnoses = select_required_columns(
        diagnosis, "diagnosis", DIAGNOSIS_ID_COL, UNIT_STAY_ID_COL, RAW_CODE_COL
    )
    tokens_to_translate = tokenize_codes(
        diagnoses.filter(~codes.contains_full_code(col(RAW_CODE_COL))),
        UNIT_STAY_ID_COL,
        DIAGNOSIS_ID_COL,
    )
    translated_flags = (
        dimension_join(tokens_to_translate, crosswalk, "token")
        .groupBy(UNIT_STAY_ID_COL, DIAGNOSIS_ID_COL)
        .agg(merge_flag_masks())
        .selectExpr(UNIT_STAY_ID_COL, FLAG_MASK_COL, "1L AS translated")
    )
    direct_flags = extract_flagged_codes(diagnoses, read=full_codes).selectExpr(
        UNIT_STAY_ID_COL, FLAG_MASK_COL, "0L AS translated"
    )
    stay_flags = roll_up(
        direct_flags.unionByName(translated_flags),
        patient,
        flag_mask=bit_or,
        translated=F.sum,
    )
    return select_indicators(
        distinct_stay_ids(patient)
        .join(stay_flags, STAY_ID_COL, "left")
        .fillna({"translated": 0}),
        STAY_ID_COL,
        "translated",
    )
