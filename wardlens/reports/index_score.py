"""Weighted comorbidity index score for each stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from wardlens.columns import HOSPITAL_ID_COL, STAY_ID_COL
from wardlens.operators.skew import salted_join
from wardlens.rules import INDICATORS
from wardlens.rules.settings import collect_indicator_settings
from wardlens.sources.workspace import checkpoint


def index_score_expr(indicator_setting: DataFrame) -> Column:
    """Build an expression that sums the configured weights of a stay's indicators."""
    return expr(
        INDICATORS.total_sql(
            collect_indicator_settings(indicator_setting, "weight"), "bigint"
        )
    ).alias("score")


def compute_index_scores(stays: DataFrame, indicator_setting: DataFrame) -> DataFrame:
    """Compute each stay's weighted score and its overall and within-hospital percentiles.

    A percentile is the fraction of stays with an equal or lower score. It is computed from a
    score histogram to avoid sorting or ranking individual stays.
    """
    # Wrap the hospital ID in a struct for a null-safe join key: stays without a hospital form one group.
    scores_df = checkpoint(
        stays.select(
            STAY_ID_COL,
            struct(HOSPITAL_ID_COL).alias("hospital"),
            index_score_expr(indicator_setting),
        )
    )

    hospital_window = Window.partitionBy("hospital")
    cume_dist_df = (
        scores_df.groupingSets([["hospital", "score"], ["score"]], "hospital", "score")
        .agg(count("*").alias("n"))
        .select(
            "hospital",
            "score",
            (
                F.sum("n").over(hospital_window.orderBy("score"))
                / F.sum("n").over(hospital_window)
            ).alias("share"),
        )
    )
    overall_percentile = F.max(when(col("hospital").isNull(), col("share"))).over(
        Window.partitionBy("score")
    )
    percentiles_df = cume_dist_df.withColumns(
        {"overall_percentile": overall_percentile, "hospital_percentile": col("share")}
    )
    joined_df = salted_join(
        scores_df, percentiles_df, ["hospital", "score"], row_id=STAY_ID_COL
    )
    return joined_df.select(
        STAY_ID_COL, "score", "overall_percentile", "hospital_percentile"
    )
