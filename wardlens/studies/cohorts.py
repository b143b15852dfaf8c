"""Cohort selection, baseline characteristics and control matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlens.columns import ADMIT_TIME_COL, HOSPITAL_ID_COL, PERSON_ID_COL, STAY_ID_COL
from wardlens.functions.attributes import age_band
from wardlens.functions.literals import create_literal_df
from wardlens.operators.ordered import OrderedGroups, before
from wardlens.operators.skew import salted_join
from wardlens.rules import INDICATORS
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import checkpoint


def select_first_eligible_stays(
    stays: DataFrame,
    required: Sequence[str],
    excluded: Sequence[str] = (),
    min_age: int = 18,
) -> DataFrame:
    """Return each person's earliest stay with all ``required`` and no ``excluded`` indicators.

    Stays below ``min_age`` or with a null age, person ID or admission time are ineligible.
    ``eligible_stays`` is the person's total number of eligible stays.
    """
    eligible_stays = stays.dropna(subset=[PERSON_ID_COL, ADMIT_TIME_COL]).filter(
        INDICATORS.has_all(*required)
        & ~INDICATORS.has_any(*excluded)
        & (col("age_years") >= min_age)
    )
    earliest_stay = min_by(
        struct(STAY_ID_COL, ADMIT_TIME_COL, "age_years", "burden"),
        struct(ADMIT_TIME_COL, STAY_ID_COL),
    )
    return (
        eligible_stays.groupBy(PERSON_ID_COL)
        .agg(earliest_stay.alias("earliest"), count("*").alias("eligible_stays"))
        .select(PERSON_ID_COL, "earliest.*", "eligible_stays")
    )


def build_baseline_table(stays: DataFrame, hospital: DataFrame) -> DataFrame:
    """Compare age, burden and each indicator between teaching (a) and non-teaching (b) hospitals.

    All variables are integers, so each hospital is aggregated to exact counts, sums and sums of
    squares. Means, sample standard deviations and standardized differences are derived from these.
    """
    moments = {
        name: (f"count({name})", f"sum({name})", f"sum({name} * {name})")
        for name in ("age_years", "burden")
    }
    for name in INDICATORS.names:
        indicator_sum = f"sum({INDICATORS.bit_sql(name)})"
        moments[name] = ("count(*)", indicator_sum, indicator_sum)
    structs_sql = ", ".join(
        f"struct('{name}' AS variable, {n} AS n, {total} AS total, {sum_squares} AS squares)"
        for name, (n, total, sum_squares) in moments.items()
    )
    hospital_moments = (
        stays.groupBy(HOSPITAL_ID_COL)
        .agg(expr(f"array({structs_sql}) AS moments"))
        .join(
            select_required_columns(
                hospital, "hospital", HOSPITAL_ID_COL, "teachingstatus"
            ),
            HOSPITAL_ID_COL,
        )
        .selectExpr("teachingstatus", "inline(moments)")
    )

    def build_summary_stats(group: str, is_teaching: bool) -> list[Column]:
        n, total, sum_squares = (
            F.sum(when(col("teachingstatus") == is_teaching, col(moment))).cast(
                "decimal(18, 0)"
            )
            for moment in ("n", "total", "squares")
        )
        variance = try_divide(
            (n * sum_squares - total * total).cast("double"), n * (n - 1)
        )
        return [
            coalesce(n.cast("bigint"), lit(0)).alias(f"n_{group}"),
            try_divide(total.cast("double"), n).alias(f"mean_{group}"),
            sqrt(variance).alias(f"sd_{group}"),
        ]

    variables = create_literal_df(
        stays.sparkSession, [{"variable": name} for name in moments], "variable string"
    )
    return (
        variables.unionByName(hospital_moments, allowMissingColumns=True)
        .groupBy("variable")
        .agg(*build_summary_stats("a", True), *build_summary_stats("b", False))
        .withColumn(
            "std_difference",
            expr("try_divide(mean_a - mean_b, sqrt((sd_a * sd_a + sd_b * sd_b) / 2))"),
        )
    )


def match_controls(
    stays: DataFrame, exposure: str = "renal_failure", seed: int = 0
) -> DataFrame:
    """Match exposed stays 1:1 to unexposed stays in the same stratum, without replacement.

    Strata are defined by gender, age band and burden excluding the exposure. Cases and controls are
    ranked separately by a seeded hash and joined on stratum and rank, which avoids pairwise
    comparisons and is independent of input order. Unmatched cases have a null ``control_stay``.
    """
    stratum_cols = ["gender", "age_band", "other_burden"]
    is_exposed = INDICATORS.has_any(exposure)
    subjects = stays.dropna(subset=["age_years", "gender"]).select(
        STAY_ID_COL,
        "gender",
        age_band(col("age_years")).alias("age_band"),
        (col("burden") - is_exposed.cast("int")).alias("other_burden"),
        is_exposed.alias("exposed"),
        xxhash64(lit(seed), STAY_ID_COL).alias("lot"),
    )
    ordered_groups = OrderedGroups.of(
        subjects, [*stratum_cols, "exposed"], ["lot", STAY_ID_COL]
    )
    ranked_df = checkpoint(ordered_groups.scan(number=before(F.sum, lit(1))))

    cases = ranked_df.filter("exposed").selectExpr(
        *stratum_cols, "number", f"{STAY_ID_COL} AS case_stay"
    )
    controls = ranked_df.filter("NOT exposed").selectExpr(
        *stratum_cols, "number", f"{STAY_ID_COL} AS control_stay"
    )
    pair_counts = ranked_df.groupBy(*stratum_cols).agg(
        expr("least(count_if(exposed), count_if(NOT exposed)) AS stratum_pairs")
    )
    return (
        salted_join(cases, pair_counts, stratum_cols, row_id="case_stay")
        .join(controls, [*stratum_cols, "number"], "left")
        .select("case_stay", *stratum_cols, "stratum_pairs", "control_stay")
    )
