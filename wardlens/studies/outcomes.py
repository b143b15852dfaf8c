"""Mortality, length of stay and charges by comorbidity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    exp,
    expr,
    least,
    product,
    sqrt,
    try_divide,
    when,
)

from wardlens.columns import HOSPITAL_ID_COL, INDICATOR_COL, STAY_ID_COL
from wardlens.functions.attributes import age_band, burden_band
from wardlens.functions.literals import create_literal_df
from wardlens.operators.ordered import exact_quantiles
from wardlens.operators.rollup import get_final_claims
from wardlens.operators.tally import count_indicators
from wardlens.rules import INDICATORS
from wardlens.sources.workspace import checkpoint

# Standard normal critical value for a 95% confidence interval.
_Z_95 = 1.96


def summarize_outcomes_by_burden(
    stays: DataFrame, billing_claim: DataFrame
) -> DataFrame:
    """Compute mortality rate, exact length-of-stay quantiles and mean final charges per comorbidity count."""
    stays_with_charges = stays.join(
        get_final_claims(billing_claim, "totalcharges"), STAY_ID_COL, "left"
    )
    stay_outcomes = checkpoint(
        stays_with_charges.select("burden", "died", "stay_days", "totalcharges")
    )
    burden_stats = stay_outcomes.groupBy("burden").agg(
        count("*").alias("stays"),
        avg("died").alias("death_rate"),
        count("totalcharges").alias("billed_stays"),
        expr(
            "try_divide(cast(sum(totalcharges) AS double), count(totalcharges)) AS mean_charges"
        ),
    )
    stay_length_quantiles = exact_quantiles(
        stay_outcomes, ["burden"], "stay_days", median_days=0.5, p90_days=0.9
    )
    return burden_stats.join(stay_length_quantiles, "burden", "left").select(
        "burden",
        "stays",
        "death_rate",
        "median_days",
        "p90_days",
        "billed_stays",
        "mean_charges",
    )


def compute_mortality_odds_ratios(stays: DataFrame) -> DataFrame:
    """Compute each indicator's odds ratio for in-hospital mortality, using stays with a known outcome.

    The crude ratio has a 95% Woolf interval. ``adjusted_ratio`` is the Mantel-Haenszel ratio
    stratified by hospital.
    """
    contingency_cells = {
        "died_with": "cases * died",
        "alive_with": "cases * (1 - died)",
        "died_without": "(stays - cases) * died",
        "alive_without": "(stays - cases) * (1 - died)",
    }
    hospital_counts = (
        count_indicators(stays.dropna(subset=["died"]), [HOSPITAL_ID_COL, "died"])
        .groupBy(INDICATOR_COL, HOSPITAL_ID_COL)
        .agg(
            *[
                expr(f"sum({count_sql}) AS {cell}")
                for cell, count_sql in contingency_cells.items()
            ]
        )
    )
    a, b, c, d = (col(cell).cast("double") for cell in contingency_cells)
    n = a + b + c + d
    odds_ratio = when(least(a, b, c, d) > 0, a * d / (b * c))
    ci_factor = when(
        odds_ratio.isNotNull(), exp(_Z_95 * sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    )
    indicator_names = create_literal_df(
        stays.sparkSession,
        [{INDICATOR_COL: name} for name in INDICATORS.names],
        f"{INDICATOR_COL} string",
    )
    return (
        indicator_names.unionByName(hospital_counts, allowMissingColumns=True)
        .groupBy(INDICATOR_COL)
        .agg(
            *[
                expr(f"coalesce(sum({cell}), 0L) AS {cell}")
                for cell in contingency_cells
            ],
            try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_ratio"),
        )
        .withColumns(
            {
                "odds_ratio": odds_ratio,
                "ci_low": odds_ratio / ci_factor,
                "ci_high": odds_ratio * ci_factor,
            }
        )
        .select(
            INDICATOR_COL,
            *contingency_cells,
            "odds_ratio",
            "ci_low",
            "ci_high",
            "adjusted_ratio",
        )
    )


def compute_standardized_mortality(stays: DataFrame) -> DataFrame:
    """Compute each hospital's standardized mortality ratio (observed / expected), adjusted for age and burden.

    A stay's expected risk is the mortality rate of its age band and burden band across all hospitals.
    """
    stratum_window = Window.partitionBy("age_band", "burden_band")
    return (
        stays.dropna(subset=["died", HOSPITAL_ID_COL])
        .withColumns(
            {
                "age_band": age_band(col("age_years")),
                "burden_band": burden_band(col("burden")),
            }
        )
        .groupBy(HOSPITAL_ID_COL, "age_band", "burden_band")
        .agg(count("*").alias("n"), F.sum("died").alias("deaths"))
        .withColumn(
            "risk",
            F.sum("deaths").over(stratum_window) / F.sum("n").over(stratum_window),
        )
        .groupBy(HOSPITAL_ID_COL)
        .agg(
            F.sum("n").alias("stays"),
            F.sum("deaths").alias("observed"),
            expr("sum(n * risk) AS expected"),
            expr("sqrt(sum(n * risk * (1 - risk))) AS deviation"),
        )
        .withColumn("ratio", expr("try_divide(observed, expected)"))
        .withColumn("z_score", expr("try_divide(observed - expected, deviation)"))
        .drop("deviation")
    )


def compute_survival_curves(stays: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier in-hospital survival curves per burden band, treating live discharges as censored."""
    day_asc_window = Window.partitionBy("burden_band").orderBy("end_day")
    day_desc_window = Window.partitionBy("burden_band").orderBy(desc("end_day"))
    return (
        stays.dropna(subset=["died", "stay_days"])
        .groupBy(
            burden_band(col("burden")).alias("burden_band"),
            ceil("stay_days").cast("int").alias("end_day"),
        )
        .agg(
            expr("count_if(died = 1) AS deaths"),
            expr("count_if(died = 0) AS discharges"),
        )
        .withColumn(
            "at_risk", F.sum(col("deaths") + col("discharges")).over(day_desc_window)
        )
        .withColumn(
            "survival", product(1 - col("deaths") / col("at_risk")).over(day_asc_window)
        )
        .select("burden_band", "end_day", "at_risk", "deaths", "discharges", "survival")
    )
