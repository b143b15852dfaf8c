"""Comorbidity prevalence: overall, by stratum, by hospital and over time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, month, trunc, try_divide, year

from wardlens.columns import (
    ADMIT_TIME_COL,
    HOSPITAL_ID_COL,
    INDICATOR_COL,
    INDICATOR_MASK_COL,
    PERSON_ID_COL,
)
from wardlens.functions.attributes import age_band
from wardlens.operators.tally import count_indicators
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import checkpoint


def compute_overall_prevalence(stays: DataFrame) -> DataFrame:
    """Compute the count and proportion of stays and persons with each indicator."""
    stays = checkpoint(stays.select(PERSON_ID_COL, INDICATOR_MASK_COL))
    persons_df = (
        stays.dropna(subset=[PERSON_ID_COL])
        .groupBy(PERSON_ID_COL)
        .agg(bit_or(INDICATOR_MASK_COL).alias(INDICATOR_MASK_COL))
    )

    def compute_prevalence(df: DataFrame, grain: str) -> DataFrame:
        counts_df = count_indicators(df)
        return counts_df.selectExpr(
            INDICATOR_COL,
            f"cases AS {grain}s",
            f"try_divide(cases, stays) AS {grain}_share",
        )

    return compute_prevalence(stays, "stay").join(
        compute_prevalence(persons_df, "person"), INDICATOR_COL
    )


def _count_by_hospital_stratum(stays: DataFrame) -> DataFrame:
    age_banded_df = stays.withColumn("age_band", age_band(col("age_years")))
    return count_indicators(age_banded_df, [HOSPITAL_ID_COL, "gender", "age_band"])


def compute_stratified_prevalence(stays: DataFrame, hospital: DataFrame) -> DataFrame:
    """Compute each indicator's prevalence by region, gender and age band, with all subtotals.

    Rolled-up dimensions are null. The grouping ID ``totalled`` distinguishes them from nulls in
    the data: its bit values are 4 for region, 2 for gender and 1 for age band. Subtotals are
    computed from pre-aggregated counts rather than individual stays.
    """
    dimensions = ("hospitalregion", "gender", "age_band")
    grouping_sets = [
        [INDICATOR_COL, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        _count_by_hospital_stratum(stays)
        .join(
            select_required_columns(
                hospital, "hospital", HOSPITAL_ID_COL, "hospitalregion"
            ),
            HOSPITAL_ID_COL,
            "left",
        )
        .groupingSets(grouping_sets, INDICATOR_COL, *dimensions)
        .agg(
            expr("int(grouping_id()) AS totalled"),
            F.sum("stays").alias("stays"),
            F.sum("cases").alias("cases"),
        )
        .selectExpr(
            "totalled",
            *dimensions,
            INDICATOR_COL,
            "stays",
            "cases",
            "cases / stays AS prevalence",
        )
    )


def compute_standardized_prevalence(stays: DataFrame) -> DataFrame:
    """Compute crude and age- and gender-standardized prevalence for each hospital.

    Uses direct standardization over the strata in which the hospital has stays, with the stays
    of all hospitals as the reference population.
    """
    stratum_window = Window.partitionBy("gender", "age_band", INDICATOR_COL)
    return (
        _count_by_hospital_stratum(stays.dropna(subset=[HOSPITAL_ID_COL]))
        .withColumn("weight", F.sum("stays").over(stratum_window))
        .groupBy(HOSPITAL_ID_COL, INDICATOR_COL)
        .agg(
            F.sum("stays").alias("stays"),
            expr("sum(cases) / sum(stays) AS crude"),
            expr("sum(weight * (cases / stays)) / sum(weight) AS standardized"),
        )
    )


def compute_monthly_trend(stays: DataFrame, baseline_months: int = 12) -> DataFrame:
    """Compare each indicator's prevalence by admission month with a baseline of the preceding calendar months."""
    month_index = year("admit_month") * 12 + month("admit_month")
    baseline_window = (
        Window.partitionBy(INDICATOR_COL)
        .orderBy(month_index)
        .rangeBetween(-baseline_months, -1)
    )
    stays_with_month_df = stays.dropna(subset=[ADMIT_TIME_COL]).withColumn(
        "admit_month", trunc(ADMIT_TIME_COL, "month")
    )
    return (
        count_indicators(stays_with_month_df, ["admit_month"])
        .selectExpr(
            "admit_month",
            INDICATOR_COL,
            "stays",
            "cases",
            "cases / stays AS prevalence",
        )
        .withColumn(
            "baseline",
            F.sum("cases").over(baseline_window) / F.sum("stays").over(baseline_window),
        )
        .withColumn("ratio", try_divide("prevalence", "baseline"))
    )
