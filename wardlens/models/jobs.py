"""Model jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.models import embeddings, mortality
from wardlens.models.clusters import cluster_stays
from wardlens.models.examples import TEST_START_DATE
from wardlens.models.propensity import compute_overlap_weights
from wardlens.models.stay_length import predict_stay_lengths
from wardlens.models.undercoding import suggest_missed_indicators
from wardlens.models.wording import impute_categories
from wardlens.plans.stays import read_stay_codes, read_stay_table
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.workspace import new_result_dir


def mortality_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Train, save and evaluate an in-hospital mortality model, and score every stay with it."""
    model_dir = output_dir or new_result_dir(spark, "mortality-model")
    return mortality.train_and_score(
        read_stay_table(spark, data_dir), model_dir, test_from
    )


def learned_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit comorbidity index weights to the local mortality data."""
    return mortality.fit_index_weights(read_stay_table(spark, data_dir))


def stay_length_model(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Predict length of stay from comorbidities and admission features."""
    return predict_stay_lengths(read_stay_table(spark, data_dir), test_from)


def propensity_weights(
    spark: SparkSession, data_dir: str, exposure: str = "renal_failure"
) -> DataFrame:
    """Compute overlap weights that balance covariates between exposed and unexposed stays."""
    return compute_overlap_weights(read_stay_table(spark, data_dir), exposure)


def comorbidity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster stays by comorbidity profile and save a summary of each cluster."""
    return cluster_stays(
        read_stay_table(spark, data_dir),
        output_dir or new_result_dir(spark, "clusters"),
        clusters,
    )


def missing_code_imputation(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Predict a code category for each diagnosis from its text."""
    return impute_categories(read_table(spark, data_dir, "diagnosis"), test_from)


def undercoded_condition_suggestions(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Suggest three comorbidities that may be missing from each stay's chart."""
    return suggest_missed_indicators(
        *read_inputs(spark, data_dir, "billing_claim"), test_from=test_from
    )


def code_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Compute an embedding for each code and find its nearest comorbidity in the embedding space."""
    return embeddings.with_nearest_indicator(
        embeddings.compute_code_embeddings(read_stay_codes(spark, data_dir), dimensions)
    )
