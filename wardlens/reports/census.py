"""Daily patient census and comorbidity burden by hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from wardlens.columns import ADMIT_TIME_COL, DISCHARGE_TIME_COL, HOSPITAL_ID_COL


def compute_daily_census(stays: DataFrame) -> DataFrame:
    """Compute the end-of-day census and burden for each hospital and day with an admission or discharge.

    Each census is valid until the hospital's next row. Open stays are counted indefinitely. Stays
    with a null hospital ID, a null admission time or a discharge before admission are excluded.
    Instead of expanding to one row per day, each stay emits +1 at admission and -1 at discharge.
    These deltas are aggregated by day before the running sum, so even the largest hospital's
    window partition has at most one row per day.
    """
    valid_stays_df = stays.dropna(subset=[HOSPITAL_ID_COL, ADMIT_TIME_COL]).filter(
        f"{DISCHARGE_TIME_COL} IS NULL OR {DISCHARGE_TIME_COL} >= {ADMIT_TIME_COL}"
    )
    deltas_sql = f"stack(2, date({ADMIT_TIME_COL}), 1, date({DISCHARGE_TIME_COL}), -1) AS (census_day, step)"
    cumulative_window = Window.partitionBy(HOSPITAL_ID_COL).orderBy("census_day")
    return (
        valid_stays_df.selectExpr(HOSPITAL_ID_COL, "burden", deltas_sql)
        .dropna(subset=["census_day"])
        .groupBy(HOSPITAL_ID_COL, "census_day")
        .agg(
            expr("count_if(step > 0) AS admissions"),
            expr("count_if(step < 0) AS discharges"),
            expr("sum(step * burden) AS burden_change"),
        )
        .select(
            HOSPITAL_ID_COL,
            "census_day",
            "admissions",
            "discharges",
            F.sum(expr("admissions - discharges"))
            .over(cumulative_window)
            .alias("census"),
            F.sum("burden_change").over(cumulative_window).alias("total_burden"),
        )
        .withColumn("mean_burden", try_divide("total_burden", "census"))
    )
