"""Hospital length-of-stay model."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log1p

from wardlens.columns import ADMIT_TIME_COL, STAY_ID_COL
from wardlens.models.examples import TEST_START_DATE, sort_and_checkpoint, split
from wardlens.models.linear import ADMISSION_FEATURES, LinearModel
from wardlens.sources.workspace import checkpoint


def fit_length_model(training_stays: DataFrame) -> LinearModel:
    """Fit a ridge regression of log(1 + days), since length of stay is long-tailed.

    If the training set is empty, the model predicts 0.
    """
    examples = sort_and_checkpoint(
        training_stays.groupBy(*ADMISSION_FEATURES).agg(
            avg(log1p("stay_days")).alias("label"), count("*").alias("weight")
        )
    )
    if examples.isEmpty():
        return LinearModel({})
    return LinearModel.fit_admission_facts(
        LinearRegression(regParam=0.005, solver="normal"), examples
    )


def predict_stay_lengths(
    stays: DataFrame, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Train on stays admitted before ``test_from`` and return ``predicted_days`` for every stay."""
    features = checkpoint(
        stays.select(
            STAY_ID_COL,
            *ADMISSION_FEATURES,
            "stay_days",
            split("stay_days", ADMIT_TIME_COL, test_from),
        )
    )
    predictions = fit_length_model(features.filter(col("split") == "train")).predict(
        features
    )
    return predictions.selectExpr(
        STAY_ID_COL, "split", "expm1(greatest(prediction, 0D)) AS predicted_days"
    )
