"""ROC AUC comparison of the weighted comorbidity index and the unweighted count as predictors of mortality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide, when, zeroifnull

from wardlens.columns import HOSPITAL_ID_COL
from wardlens.functions.literals import create_literal_df
from wardlens.reports.index_score import index_score_expr


def _placement_value(predictor_col: str) -> Column:
    """Return the fraction of a stay's death-survivor pairs in which the death ranks higher, counting ties as 0.5."""
    hospital_window = Window.partitionBy(HOSPITAL_ID_COL)

    def compute_fraction_below(died: int) -> Column:
        stay_count = F.sum(when(col("died") == died, col("stays")).otherwise(0))
        cumulative_count = stay_count.over(hospital_window.orderBy(predictor_col))
        tie_count = stay_count.over(
            hospital_window.orderBy(predictor_col).rangeBetween(
                Window.currentRow, Window.currentRow
            )
        )
        return try_divide(
            cumulative_count - tie_count / 2, stay_count.over(hospital_window)
        )

    return when(col("died") == 1, compute_fraction_below(0)).otherwise(
        1 - compute_fraction_below(1)
    )


def compare_index_and_burden_auc(
    stays: DataFrame, indicator_setting: DataFrame
) -> DataFrame:
    """Compute the ROC AUC of the index and of burden per hospital, plus an overall row with a null hospital ID.

    ``difference_se`` is the standard error of the paired AUC difference (DeLong, DeLong and
    Clarke-Pearson, 1988). To avoid a pairwise join, stays are counted by outcome, score and burden,
    and placement values are derived from cumulative sums over this small aggregate.
    """
    group_cols = ["died", "score", "burden"]
    placements = (
        stays.dropna(subset=["died", HOSPITAL_ID_COL])
        .withColumn("score", index_score_expr(indicator_setting))
        .groupingSets(
            [[HOSPITAL_ID_COL, *group_cols], group_cols], HOSPITAL_ID_COL, *group_cols
        )
        .agg(count("*").alias("stays"))
        # Add a zero-count row so the overall row is present even when the input is empty.
        .unionByName(
            create_literal_df(stays.sparkSession, [{"stays": 0}], "stays long"),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "by_score": _placement_value("score"),
                "by_burden": _placement_value("burden"),
            }
        )
    )
    outcome_window = Window.partitionBy(HOSPITAL_ID_COL, "died")
    placement_diff = col("by_score") - col("by_burden")
    deviation = placement_diff - try_divide(
        F.sum(col("stays") * placement_diff).over(outcome_window),
        F.sum("stays").over(outcome_window),
    )

    def sum_over_stays(died: int, value_sql: str = "1") -> Column:
        return expr(f"sum(stays * {value_sql}) FILTER (WHERE died = {died})")

    def variance_of_mean(died: int) -> Column:
        return try_divide(
            sum_over_stays(died, "pow(deviation, 2)"), sum_over_stays(died) - 1
        ) / sum_over_stays(died)

    return (
        placements.withColumn("deviation", deviation)
        .groupBy(HOSPITAL_ID_COL)
        .agg(
            zeroifnull(sum_over_stays(1)).alias("deaths"),
            zeroifnull(sum_over_stays(0)).alias("survivors"),
            (sum_over_stays(1, "by_score") / sum_over_stays(1)).alias("score_auc"),
            (sum_over_stays(1, "by_burden") / sum_over_stays(1)).alias("burden_auc"),
            sqrt(variance_of_mean(1) + variance_of_mean(0)).alias("difference_se"),
        )
    )
