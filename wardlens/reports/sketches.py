"""Approximate aggregations using bounded-size sketches that can be merged across tasks and hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from wardlens.columns import HOSPITAL_ID_COL, INDICATOR_COL, PERSON_ID_COL
from wardlens.operators.tally import explode_indicators
from wardlens.rules import INDICATORS

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_person_sketches(stays: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact stay count and a HyperLogLog sketch of person IDs per indicator and hospital.

    Each sketch has ``2 ** precision`` buckets; the default precision gives a standard error of 0.8%.
    """
    # Hash the IDs first: sketches ignore empty strings, which are valid person IDs.
    return (
        stays.dropna(subset=[PERSON_ID_COL, HOSPITAL_ID_COL])
        .select(
            HOSPITAL_ID_COL,
            xxhash64(PERSON_ID_COL).alias("person"),
            explode(INDICATORS.members()).alias(INDICATOR_COL),
        )
        .groupBy(INDICATOR_COL, HOSPITAL_ID_COL)
        .agg(
            count("*").alias("stays"),
            hll_sketch_agg("person", precision).alias("sketch"),
        )
    )


def estimate_distinct_persons(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct persons per indicator and hospital, with overall totals under a null hospital ID."""
    return sketches_df.groupingSets(
        [[INDICATOR_COL, HOSPITAL_ID_COL], [INDICATOR_COL]],
        INDICATOR_COL,
        HOSPITAL_ID_COL,
    ).agg(
        F.sum("stays").alias("stays"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("persons"),
    )


def estimate_stay_length_quantiles(
    stays: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the median and upper quantiles of the length of stay with and without each indicator."""
    approx_quantiles = percentile_approx(
        "stay_days", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        explode_indicators(stays.dropna(subset=["stay_days"]), "stay_days")
        .groupBy(INDICATOR_COL, "indicator_value")
        .agg(
            count("*").alias("stays"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
