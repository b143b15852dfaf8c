"""Frequent itemset mining for indicator combinations and code pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_join, col, size, sort_array

from wardlens.columns import INDICATOR_COL, INDICATOR_MASK_COL, STAY_ID_COL
from wardlens.functions.literals import typed_literal
from wardlens.operators.baskets import count_code_pairs
from wardlens.operators.tally import count_indicators
from wardlens.rules import INDICATORS
from wardlens.sources.workspace import checkpoint


def _min_support_count(min_support: float, total_stays: int) -> int:
    """Convert relative support to a stay count, rounded up. Parse it as an exact decimal to avoid float error."""
    return math.ceil(Fraction(str(min_support)) * total_stays)


def frequent_indicator_sets(
    stays: DataFrame, min_support: float = 0.001, min_stays: int = 5
) -> DataFrame:
    """Return every indicator set that occurs in at least ``min_stays`` stays and ``min_support`` of all stays.

    ``lift`` is the ratio of a set's support to its expected support if the indicators were independent.
    """
    masks = checkpoint(stays.select(INDICATOR_MASK_COL))
    indicator_counts = count_indicators(masks).collect()
    total_stays = max(indicator_counts[0]["stays"], 1)
    min_count = max(min_stays, _min_support_count(min_support, total_stays), 1)

    baskets = masks.select(INDICATORS.members().alias("items"))
    # Subtract 0.5 so that FPGrowth's internal rounding cannot raise the threshold.
    itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / total_stays, 1.0))
        .fit(baskets)
        .freqItemsets
    )

    item_supports = typed_literal(
        {row[INDICATOR_COL]: row["cases"] / total_stays for row in indicator_counts},
        "map<string, double>",
    )
    support = col("freq") / total_stays
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), "+").alias("itemset"),
        size("items").alias("set_size"),
        col("freq").alias("stays"),
        support.alias("support"),
        aggregate(
            "items", support, lambda lift, name: lift / item_supports[name]
        ).alias("lift"),
    )


def frequent_code_pairs(stay_codes: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the pairs of full codes that co-occur in at least ``min_support`` of the stays that have a code.

    Infrequent codes are pruned before pairing; the counts of the returned pairs are exact.
    """
    stay_codes = checkpoint(stay_codes)
    coded_stay_count = stay_codes.select(STAY_ID_COL).distinct().count()
    return count_code_pairs(
        stay_codes, max(_min_support_count(min_support, coded_stay_count), 1)
    )
