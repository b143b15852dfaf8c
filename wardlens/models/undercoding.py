"""Predict comorbidities missing from a chart, based on the indicators that final bills add to charts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    sort_array,
    struct,
    zip_with,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    INDICATOR_COL,
    INDICATOR_MASK_COL,
    STAY_ID_COL,
)
from wardlens.functions.literals import typed_literal
from wardlens.models.examples import TEST_START_DATE, split
from wardlens.operators.skew import salted_join
from wardlens.operators.tally import count_cooccurrences
from wardlens.plans.code_systems import billed_stays_with_flags
from wardlens.plans.stays import stay_table
from wardlens.rules import INDICATORS, STANDARD
from wardlens.sources.workspace import checkpoint

_PRIOR_MISSES = 8


@dataclass(frozen=True)
class UndercodingModel:
    """Model of how often each indicator is billed when it is missing from the chart.

    ``rates`` holds the base miss rates over all charts, and each charted indicator multiplies
    them by its ``factors``. All lists follow the order of ``INDICATORS.names``.
    """

    rates: list[float]
    factors: dict[str, list[float]]

    @classmethod
    def fit(cls, billed_charts: DataFrame) -> UndercodingModel:
        """Fit the model on rows with the chart's indicator mask and the bill's mask in ``billed``.

        Each factor is the ratio of observed to expected misses, smoothed towards 1 for small counts.
        A single aggregation provides all the counts: 30 pairs for each of 31 conditions.
        """
        absent_mask_sql = f"~{INDICATOR_MASK_COL}"
        cooccurrences = count_cooccurrences(
            billed_charts, charts=absent_mask_sql, misses=f"billed & {absent_mask_sql}"
        )
        counts = {
            (row["given"], row[INDICATOR_COL]): (row["misses"], row["charts"])
            for row in cooccurrences.collect()
        }

        def get_counts(given: str | None) -> list[tuple[int, int]]:
            return [counts.get((given, name), (0, 0)) for name in INDICATORS.names]

        def compute_factors(given: str) -> list[float]:
            counts_and_rates = zip(get_counts(given), base_rates)
            return [
                (misses + _PRIOR_MISSES) / (charts * rate + _PRIOR_MISSES)
                for (misses, charts), rate in counts_and_rates
            ]

        base_rates = [
            (misses + 0.5) / (charts + 1) for misses, charts in get_counts(None)
        ]
        return cls(
            base_rates, {given: compute_factors(given) for given in INDICATORS.names}
        )

    def ranking(self) -> Column:
        """Return an array of a chart's absent indicators, sorted by descending ``score`` and then by name."""
        charted = INDICATORS.members()
        factors = typed_literal(self.factors, "map<string, array<double>>")
        scores = aggregate(
            charted,
            typed_literal(self.rates, "array<double>"),
            lambda acc, given: zip_with(
                acc, factors[given], lambda score, factor: score * factor
            ),
        )
        entries = zip_with(
            scores,
            typed_literal(INDICATORS.names, "array<string>"),
            lambda score, name: struct(
                (-score).alias("rank"), name.alias(INDICATOR_COL), score.alias("score")
            ),
        )
        return sort_array(
            F.filter(
                entries, lambda entry: ~array_contains(charted, entry[INDICATOR_COL])
            )
        )


def suggest_missed_indicators(
    patient: DataFrame,
    diagnosis: DataFrame,
    billing_claim: DataFrame,
    top_n: int = 3,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Return the ``top_n`` absent indicators that each stay's bill is most likely to add.

    The model is trained only on billed stays admitted before ``test_from``. Each distinct
    indicator mask is scored once.
    """
    charts = checkpoint(
        stay_table(patient, diagnosis).select(
            STAY_ID_COL, ADMIT_TIME_COL, INDICATOR_MASK_COL
        )
    )
    bills = billed_stays_with_flags(patient, billing_claim).select(
        STAY_ID_COL, STANDARD.resolve().alias("billed")
    )
    model = UndercodingModel.fit(
        charts.join(bills, STAY_ID_COL).filter(
            split("billed", ADMIT_TIME_COL, test_from) == "train"
        )
    )

    suggestions = (
        charts.select(INDICATOR_MASK_COL)
        .distinct()
        .withColumn("best", F.slice(model.ranking(), 1, top_n))
    )
    return (
        salted_join(charts, suggestions, [INDICATOR_MASK_COL], row_id=STAY_ID_COL)
        .selectExpr(STAY_ID_COL, "posexplode_outer(best) AS (position, suggestion)")
        .filter("position IS NOT NULL")
        .selectExpr(
            STAY_ID_COL,
            "position + 1 AS place",
            f"suggestion.{INDICATOR_COL}",
            "suggestion.score",
        )
    )
