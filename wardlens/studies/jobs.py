"""Entry points for study jobs that read from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.stays import read_stay_table
from wardlens.sources.folder import read_table
from wardlens.studies import cohorts, outcomes, timelines
from wardlens.studies.score_validation import compare_index_and_burden_auc


def heart_failure_cohort(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("congestive_heart_failure",),
    excluded: Sequence[str] = ("metastatic_cancer",),
    min_age: int = 18,
) -> DataFrame:
    """Select each adult's first stay with heart failure and without metastatic cancer."""
    return cohorts.select_first_eligible_stays(
        read_stay_table(spark, data_dir), required, excluded, min_age
    )


def cohort_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline patient characteristics between teaching and non-teaching hospitals."""
    return cohorts.build_baseline_table(
        read_stay_table(spark, data_dir), read_table(spark, data_dir, "hospital")
    )


def matched_controls(
    spark: SparkSession, data_dir: str, exposure: str = "renal_failure"
) -> DataFrame:
    """Match each exposed stay to a comparable unexposed stay."""
    return cohorts.match_controls(read_stay_table(spark, data_dir), exposure)


def care_episode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transfers and overlapping stays into episodes of care, and profile each episode."""
    return timelines.build_care_episodes(read_stay_table(spark, data_dir))


def readmission_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each live discharge was followed by a readmission within 30 days."""
    return timelines.flag_readmissions(read_stay_table(spark, data_dir))


def outcomes_by_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mortality, length of stay and charges by comorbidity count."""
    return outcomes.summarize_outcomes_by_burden(
        read_stay_table(spark, data_dir), read_table(spark, data_dir, "billing_claim")
    )


def mortality_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate crude and hospital-adjusted mortality odds ratios for each comorbidity."""
    return outcomes.compute_mortality_odds_ratios(read_stay_table(spark, data_dir))


def hospital_standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed deaths with those expected from its case mix."""
    return outcomes.compute_standardized_mortality(read_stay_table(spark, data_dir))


def survival_by_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-hospital survival curves for each burden band."""
    return outcomes.compute_survival_curves(read_stay_table(spark, data_dir))


def index_score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted index and the comorbidity count as predictors of mortality, using ROC AUC."""
    return compare_index_and_burden_auc(
        read_stay_table(spark, data_dir),
        read_table(spark, data_dir, "indicator_setting"),
    )
