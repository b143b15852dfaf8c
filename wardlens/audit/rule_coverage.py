"""Coverage analysis for the built-in rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    try_divide,
)

from wardlens.columns import (
    CHARTED_TIME_COL,
    CODE_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    HOSPITAL_ID_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions.literals import create_literal_df
from wardlens.operators.classify import (
    extract_truncated_and_full_codes,
    cut_codes,
    extract_flagged_codes,
    full_codes,
    with_flag_mask,
)
from wardlens.operators.ordered import top_n_per_group
from wardlens.operators.rollup import (
    roll_up_indicator_masks,
    build_agg_exprs,
    aggregate_by_stay_indicator,
    roll_up,
    stays_with_flags,
)
from wardlens.operators.spans import with_span_labels
from wardlens.operators.tally import cross_tabulate
from wardlens.plans.code_systems import billed_stays_with_flags
from wardlens.rules import STANDARD, RuleSet


def count_rule_hits(
    patient: DataFrame, diagnosis: DataFrame, rules: RuleSet = STANDARD
) -> DataFrame:
    """Count the stays each rule matches on truncated and on full codes, including rules with no matches."""
    spans = [
        (low, high, rule_id)
        for rule_id, rule in enumerate(rules.rules)
        for low, high in rule.spans
    ]
    matches = with_span_labels(
        extract_truncated_and_full_codes(diagnosis, UNIT_STAY_ID_COL),
        CODE_COL,
        spans,
        "rule",
    )
    counts = (
        roll_up(matches, patient, by=["rule"], cut=bool_or, full=bool_or)
        .groupBy("rule")
        .agg(count_if("cut").alias("cut_stays"), count_if("full").alias("full_stays"))
    )
    rule_metadata = create_literal_df(
        patient.sparkSession,
        [
            {
                "rule": rule_id,
                "flag": rule.flag,
                "first_code": rule.codes[0],
                "kind": rule.kind,
            }
            for rule_id, rule in enumerate(rules.rules)
        ],
        "rule bigint, flag string, first_code string, kind string",
    )
    return rule_metadata.join(counts, "rule", "left").drop("rule").fillna(0)


def indicator_evidence(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Summarise the codes and diagnoses supporting each positive indicator of a stay."""
    diagnoses = (
        extract_flagged_codes(diagnosis, DIAGNOSIS_ID_COL, CHARTED_TIME_COL)
        .distinct()
        .selectExpr(
            "*",
            "1L AS diagnoses",
            f"{DIAGNOSIS_ID_COL} AS lowest_diagnosisid",
            f"{CHARTED_TIME_COL} AS first_charted",
            f"{CHARTED_TIME_COL} AS last_charted",
        )
    )
    agg_funcs = {
        "diagnoses": F.sum,
        "lowest_diagnosisid": F.min,
        "first_charted": F.min,
        "last_charted": F.max,
    }
    per_code = roll_up(diagnoses, patient, by=[CODE_COL, FLAG_MASK_COL], **agg_funcs)
    return aggregate_by_stay_indicator(
        per_code,
        sort_array(collect_list(CODE_COL)).alias("codes"),
        *build_agg_exprs(agg_funcs),
    )


def rank_unmatched_codes(
    patient: DataFrame, diagnosis: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each hospital's ``top_n`` truncated codes that set no flag, ranked by unit stay count."""
    unmatched = with_flag_mask(cut_codes(diagnosis, UNIT_STAY_ID_COL)).filter(
        (col(FLAG_MASK_COL) == 0) & (col(CODE_COL) != "")
    )
    deduplicated = (
        unmatched.select(UNIT_STAY_ID_COL, CODE_COL)
        .distinct()
        .withColumn("unit_stays", lit(1))
    )
    counts = roll_up(
        deduplicated, patient, to=HOSPITAL_ID_COL, by=[CODE_COL], unit_stays=F.sum
    )
    top_codes = top_n_per_group(
        counts, [HOSPITAL_ID_COL], [desc("unit_stays"), CODE_COL], top_n
    )
    return top_codes.select(HOSPITAL_ID_COL, "place", CODE_COL, "unit_stays")


def _indicator_masks(stays: DataFrame, output_col: str) -> DataFrame:
    return stays.select(STAY_ID_COL, STANDARD.resolve().alias(output_col))


def compute_truncation_loss(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """For each indicator, count the stays where it is set by truncated codes, full codes, both or neither."""
    stays = roll_up_indicator_masks(
        extract_truncated_and_full_codes(diagnosis, UNIT_STAY_ID_COL),
        patient,
        "cut",
        "full",
    )
    counts = cross_tabulate(stays, "cut", "full")
    return counts.withColumn(
        "lost_share", expr("try_divide(full_only, in_both + full_only)")
    )


def chart_claim_agreement(
    patient: DataFrame, diagnosis: DataFrame, billing_claim: DataFrame
) -> DataFrame:
    """Cross-tabulate charted full codes against final claims per indicator and compute Cohen's kappa."""
    chart_masks = _indicator_masks(
        stays_with_flags(patient, diagnosis, full_codes), "chart"
    )
    claim_masks = _indicator_masks(
        billed_stays_with_flags(patient, billing_claim), "claim"
    )
    both, chart_only, claim_only, neither = (
        col(col_name).cast("double")
        for col_name in ("in_both", "chart_only", "claim_only", "in_neither")
    )
    chance_disagreement = (both + chart_only) * (chart_only + neither) + (
        both + claim_only
    ) * (claim_only + neither)
    kappa = try_divide(
        2 * (both * neither - chart_only * claim_only), chance_disagreement
    )
    return cross_tabulate(
        chart_masks.join(claim_masks, STAY_ID_COL), "chart", "claim"
    ).withColumn("kappa", kappa)
