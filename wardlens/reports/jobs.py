"""Report jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.stays import read_stay_table
from wardlens.reports import combinations, prevalence, sketches
from wardlens.reports.census import compute_daily_census
from wardlens.reports.index_score import compute_index_scores
from wardlens.sources.folder import read_table
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import new_result_dir


def comorbidity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stay-level and person-level prevalence of each comorbidity."""
    return prevalence.compute_overall_prevalence(read_stay_table(spark, data_dir))


def prevalence_by_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comorbidity prevalence by region, gender and age band, with all subtotals."""
    return prevalence.compute_stratified_prevalence(
        read_stay_table(spark, data_dir), read_table(spark, data_dir, "hospital")
    )


def standardized_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age- and gender-standardized prevalence for comparing hospitals."""
    return prevalence.compute_standardized_prevalence(read_stay_table(spark, data_dir))


def prevalence_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each comorbidity's monthly prevalence with a trailing 12-month baseline."""
    return prevalence.compute_monthly_trend(read_stay_table(spark, data_dir))


def comorbidity_index_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stay using the configured weights, with overall and within-hospital percentiles."""
    return compute_index_scores(
        read_stay_table(spark, data_dir),
        read_table(spark, data_dir, "indicator_setting"),
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of comorbidities co-occurs relative to chance."""
    return combinations.compute_pair_associations(read_stay_table(spark, data_dir))


def top_comorbidity_patterns(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """List the most frequent comorbidity combinations in each age band."""
    return combinations.find_top_patterns(read_stay_table(spark, data_dir), top)


def comorbidity_onset_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each comorbidity is first recorded before another."""
    return combinations.compute_onset_order(read_stay_table(spark, data_dir))


def approx_persons_by_indicator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per comorbidity and hospital, and return approximate distinct person counts."""
    sketches_df = sketches.build_person_sketches(read_stay_table(spark, data_dir))
    return sketches.estimate_distinct_persons(
        overwrite_table(
            sketches_df, output_dir or new_result_dir(spark, "person-sketches")
        )
    )


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the length of stay with and without each comorbidity."""
    return sketches.estimate_stay_length_quantiles(read_stay_table(spark, data_dir))


def hospital_census_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hospital's end-of-day census and comorbidity burden for bed and staff planning."""
    return compute_daily_census(read_stay_table(spark, data_dir))
