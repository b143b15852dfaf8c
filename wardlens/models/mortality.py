"""In-hospital mortality models."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, floor, try_element_at

from wardlens.columns import (
    ADMIT_TIME_COL,
    INDICATOR_COL,
    INDICATOR_MASK_COL,
    STAY_ID_COL,
)
from wardlens.functions.literals import typed_literal
from wardlens.models.examples import TEST_START_DATE, split, build_weighted_examples
from wardlens.models.linear import ADMISSION_FEATURES, LinearModel, log_odds, logistic
from wardlens.operators.tally import count_indicators
from wardlens.rules import INDICATORS
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_RISK_BINS = 10_000


def fit_risk_model(training_stays: DataFrame) -> LinearModel:
    """Fit a logistic regression of ``died`` on the indicators, age, gender and admission source."""
    examples = build_weighted_examples(
        training_stays, ADMISSION_FEATURES, col("died"), prior=0.5
    )
    return LinearModel.fit_admission_facts(
        LogisticRegression(regParam=0.002), examples, log_odds
    )


def with_risk(stays: DataFrame, model_dir: str) -> DataFrame:
    """Add each stay's mortality ``risk``, as predicted by the saved model."""
    predictions = LinearModel.load(stays.sparkSession, model_dir).predict(stays)
    return predictions.withColumn("risk", logistic(col("prediction"))).drop(
        "prediction"
    )


def evaluate(scored_stays: DataFrame) -> DataFrame:
    """Compute discrimination and calibration metrics for ``risk`` per split, over stays with a known outcome.

    ``auc`` is the area under the ROC curve, treating risks in the same bin of width 0.0001 as
    tied. ``calibration_error`` is the expected calibration error over ten equal-width risk bins.
    """
    risk_window = Window.partitionBy("split").orderBy("bin")
    return (
        scored_stays.dropna(subset=["died"])
        .groupBy("split", floor(col("risk") * _RISK_BINS).alias("bin"))
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "sum(died) AS d",
                    "sum(risk) AS r",
                    "sum(pow(died - risk, 2)) AS e",
                ],
            )
        )
        .withColumn(
            "outranked",
            col("d") * (F.sum(expr("n - d")).over(risk_window) - expr("(n - d) / 2")),
        )
        .groupBy("split", floor(col("bin") * 10 / _RISK_BINS))
        .agg(*[F.sum(name).alias(name) for name in ("n", "d", "r", "e", "outranked")])
        .groupBy("split")
        .agg(
            expr("sum(n) AS stays"),
            expr("sum(d) / sum(n) AS death_rate"),
            expr("sum(r) / sum(n) AS mean_risk"),
            expr("try_divide(sum(outranked), double(sum(d)) * sum(n - d)) AS auc"),
            expr("sum(e) / sum(n) AS brier_score"),
            expr("sum(abs(r - d)) / sum(n) AS calibration_error"),
        )
    )


def train_and_score(
    stays: DataFrame, output_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Train on stays admitted before ``test_from`` and return the ``split`` and ``risk`` of every stay.

    The model is saved to ``<output_dir>/model`` and reloaded for scoring. The metrics from
    ``evaluate`` are written to ``<output_dir>/evaluation``.
    """
    features = checkpoint(
        stays.select(
            STAY_ID_COL,
            *ADMISSION_FEATURES,
            "died",
            split("died", ADMIT_TIME_COL, test_from),
        )
    )
    fit_risk_model(features.filter(col("split") == "train")).save(
        stays.sparkSession, f"{output_dir}/model"
    )

    scored_stays = with_risk(features, f"{output_dir}/model")
    for row in overwrite_table(
        evaluate(scored_stays), f"{output_dir}/evaluation"
    ).collect():
        log.info("mortality model: %s", row.asDict())
    return scored_stays.select(STAY_ID_COL, "split", "risk")


def fit_index_weights(stays: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Estimate each indicator's mortality odds ratio, adjusted for the others, and derive its index points.

    The logistic regression minimises mean log loss plus ``l2_penalty`` times the sum of the squared
    coefficients. Points are ten times the coefficient, rounded. Odds ratios and points are null
    unless the data contains both deaths and survivors.
    """
    examples = build_weighted_examples(
        stays.select(INDICATOR_MASK_COL, "died").dropna(),
        [INDICATOR_MASK_COL],
        col("died"),
    )
    coefficients = {}
    if examples.agg(F.min("label") < F.max("label")).first()[0]:
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-13, maxIter=500
        )
        coefficients = LinearModel.fit(
            estimator, examples, INDICATORS.names
        ).coefficients

    coefficient = try_element_at(
        typed_literal(coefficients, "map<string, double>"), INDICATOR_COL
    )
    return count_indicators(examples, copies="bigint(weight)").select(
        INDICATOR_COL,
        col("cases").alias("stays"),
        exp(coefficient).alias("odds_ratio"),
        F.round(10 * coefficient).cast("int").alias("points"),
    )
