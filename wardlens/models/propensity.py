"""Propensity score weights that balance covariates between stays with and without a condition."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from wardlens.columns import INDICATOR_MASK_COL, STAY_ID_COL
from wardlens.models.examples import build_weighted_examples
from wardlens.models.linear import LinearModel, logistic
from wardlens.rules import INDICATORS
from wardlens.sources.workspace import checkpoint

_PROPENSITY_EPSILON = 1e-9


def compute_overlap_weights(
    stays: DataFrame, exposure: str = "renal_failure"
) -> DataFrame:
    """Compute the propensity score for ``exposure`` and the overlap weight of each stay with a known age.

    The weight is the probability of belonging to the other group. With an unpenalised logistic
    regression on age and the other indicators, the weighted mean of each covariate is the same
    in both groups (Li, Morgan and Zaslavsky, 2018).
    """
    exposed = INDICATORS.has_any(exposure).cast("int")
    covariates = ["age_years", *(name for name in INDICATORS.names if name != exposure)]

    cohort = checkpoint(
        stays.dropna(subset=["age_years"]).select(
            STAY_ID_COL, INDICATOR_MASK_COL, "age_years"
        )
    )
    examples = build_weighted_examples(
        cohort, [INDICATOR_MASK_COL, "age_years"], exposed, prior=0.001
    )
    model = LinearModel.fit(LogisticRegression(tol=1e-8), examples, covariates)

    propensity = least(
        greatest(logistic(col("prediction")), lit(_PROPENSITY_EPSILON)),
        lit(1 - _PROPENSITY_EPSILON),
    )
    scored_stays = model.predict(cohort).select(
        STAY_ID_COL, exposed.alias("exposed"), propensity.alias("propensity")
    )
    return scored_stays.withColumn(
        "weight", expr("if(exposed = 1, 1 - propensity, propensity)")
    )
