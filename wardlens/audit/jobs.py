"""Audit jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.audit import charting, custom_rules, inputs, rule_coverage
from wardlens.plans.stays import read_stay_table
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import new_result_dir


def profile_custom_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report problems in the custom rule sets, then profile every stay with each rule set."""
    patient, diagnosis, code_rule, indicator_rule = read_inputs(
        spark, data_dir, "code_rule", "indicator_rule"
    )
    report_dir = output_dir or new_result_dir(spark, "rule-problems")
    custom_rules.report_rule_problems(code_rule, indicator_rule, report_dir)
    return custom_rules.profile_with_rules(
        patient, diagnosis, code_rule, indicator_rule
    )


def custom_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which custom rules are invalid, unused or redundant."""
    return custom_rules.audit_rules(*read_inputs(spark, data_dir, "code_rule"))


def rule_set_comparison(
    spark: SparkSession,
    data_dir: str,
    old: str = "registry_v1",
    new: str = "registry_v2",
) -> DataFrame:
    """Count the stays that a new version of a custom rule set would reclassify."""
    return custom_rules.compare_rule_sets(
        *read_inputs(spark, data_dir, "code_rule", "indicator_rule"), old, new
    )


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays matched by each built-in rule, including rules with no matches."""
    return rule_coverage.count_rule_hits(*read_inputs(spark, data_dir))


def indicator_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each positive indicator back to its source diagnoses."""
    return rule_coverage.indicator_evidence(*read_inputs(spark, data_dir))


def unmatched_code_ranking(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Rank each hospital's most frequent codes that match no rule."""
    return rule_coverage.rank_unmatched_codes(*read_inputs(spark, data_dir), top)


def truncation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the false negatives and false positives caused by truncating codes to five characters."""
    return rule_coverage.compute_truncation_loss(*read_inputs(spark, data_dir))


def chart_claim_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the comorbidities in charts and in final billing claims."""
    return rule_coverage.chart_claim_agreement(
        *read_inputs(spark, data_dir, "billing_claim")
    )


def code_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that were unknown, not yet valid or retired on the date they were charted."""
    diagnosis = read_table(spark, data_dir, "diagnosis")
    code_dictionary = read_table(spark, data_dir, "code_dictionary")
    return inputs.audit_code_validity(diagnosis, code_dictionary)


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys, referential integrity and timestamps of the inputs before a build."""
    return inputs.build_validation_report(*read_inputs(spark, data_dir, "hospital"))


def diagnosis_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unusable diagnosis rows and count all rows by hospital and outcome."""
    patient, diagnosis = read_inputs(spark, data_dir)
    overwrite_table(
        inputs.find_unusable_diagnoses(patient, diagnosis),
        output_dir or new_result_dir(spark, "quarantine"),
    )
    return inputs.compute_attrition(patient, diagnosis)


def hospital_coding_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals whose coding depth is too low for negative indicators to be reliable."""
    return charting.coding_depth(*read_inputs(spark, data_dir))


def chronic_coding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stays that are missing a chronic condition recorded in the person's earlier stays."""
    return charting.find_chronic_gaps(
        read_stay_table(spark, data_dir),
        read_table(spark, data_dir, "indicator_setting"),
    )


def chart_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of stays with and without each indicator for manual review."""
    return charting.sample_for_review(
        read_stay_table(spark, data_dir), per_stratum, seed
    )
