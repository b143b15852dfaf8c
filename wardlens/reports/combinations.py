"""Comorbidity co-occurrence and onset order."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    least,
    percentile,
    sqrt,
    struct,
    to_date,
    try_divide,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    INDICATOR_COL,
    INDICATOR_MASK_COL,
    PERSON_ID_COL,
)
from wardlens.functions.attributes import age_band
from wardlens.functions.literals import create_literal_df
from wardlens.operators.ordered import top_n_per_group
from wardlens.operators.tally import count_cooccurrences
from wardlens.rules import INDICATORS
from wardlens.sources.workspace import checkpoint


def compute_pair_associations(stays: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, lift and phi coefficient for each of the 435 indicator pairs."""
    counts_df = checkpoint(count_cooccurrences(stays))
    marginal_counts_df = counts_df.filter("given IS NULL")
    counts_a_df = marginal_counts_df.selectExpr(
        f"{INDICATOR_COL} AS indicator_a", "cases AS stays_a", "stays AS all_stays"
    )
    counts_b_df = marginal_counts_df.selectExpr(
        f"{INDICATOR_COL} AS indicator_b", "cases AS stays_b"
    )
    joint_counts_df = counts_df.selectExpr(
        "given AS indicator_a", f"{INDICATOR_COL} AS indicator_b", "cases AS stays_both"
    )
    pairs_df = create_literal_df(
        stays.sparkSession,
        [
            {"indicator_a": a, "indicator_b": b}
            for a, b in combinations(sorted(INDICATORS.names), 2)
        ],
        "indicator_a string, indicator_b string",
    )
    n, a, b, both = (
        col(name).cast("double")
        for name in ("all_stays", "stays_a", "stays_b", "stays_both")
    )
    return (
        pairs_df.join(counts_a_df, "indicator_a", "left")
        .join(counts_b_df, "indicator_b", "left")
        .join(joint_counts_df, ["indicator_a", "indicator_b"], "left")
        .fillna(0)
        .withColumn("lift", try_divide(n * both, a * b))
        .withColumn(
            "phi", try_divide(n * both - a * b, sqrt(a * (n - a) * b * (n - b)))
        )
        .drop("all_stays")
    )


def find_top_patterns(stays: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent exact combinations of two or more indicators per age band, with death rates."""
    patterns_df = (
        stays.filter(col("burden") >= 2)
        .groupBy(age_band(col("age_years")).alias("age_band"), INDICATOR_MASK_COL)
        .agg(count("*").alias("stays"), avg("died").alias("death_rate"))
        .withColumn("pattern", array_join(INDICATORS.members(), "+"))
    )
    top_patterns_df = top_n_per_group(
        patterns_df, ["age_band"], [desc("stays"), "pattern"], top_n
    )
    return top_patterns_df.select("age_band", "place", "pattern", "stays", "death_rate")


def compute_onset_order(stays: DataFrame) -> DataFrame:
    """Count persons with one indicator first recorded before another, and compute the median gap in days.

    Each person is aggregated to at most 30 onset dates before pairing. The median is computed
    from a histogram of gaps in days, whose size is bounded by the date range.
    """
    onsets_df = (
        stays.dropna(subset=[PERSON_ID_COL, ADMIT_TIME_COL])
        .select(
            PERSON_ID_COL,
            to_date(ADMIT_TIME_COL).alias("day"),
            explode(INDICATORS.members()).alias(INDICATOR_COL),
        )
        .groupBy(PERSON_ID_COL, INDICATOR_COL)
        .agg(F.min("day").alias("day"))
        .groupBy(PERSON_ID_COL)
        .agg(
            collect_list(struct(INDICATOR_COL, "day")).alias("onsets"),
            (F.min("day") < F.max("day")).alias("differ"),
        )
        .filter("differ")
    )
    pair_cols = ("earlier_indicator", "later_indicator")
    unordered_pair_window = Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    return (
        onsets_df.selectExpr(
            "onsets", "inline(onsets) AS (earlier_indicator, earlier_day)"
        )
        .selectExpr(
            "earlier_indicator",
            "earlier_day",
            "inline(onsets) AS (later_indicator, later_day)",
        )
        .filter("earlier_day < later_day")
        .groupBy(*pair_cols, datediff("later_day", "earlier_day").alias("days"))
        .agg(count("*").alias("n"))
        .groupBy(*pair_cols)
        .agg(
            F.sum("n").alias("persons"),
            percentile("days", 0.5, col("n")).alias("median_days"),
        )
        .withColumn(
            "reverse_persons",
            F.sum("persons").over(unordered_pair_window) - col("persons"),
        )
        .select(*pair_cols, "persons", "reverse_persons", "median_days")
    )
