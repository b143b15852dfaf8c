"""Coding completeness metrics and chart review samples for validating indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    least,
    lit,
    posexplode,
    try_divide,
    xxhash64,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    CODE_COL,
    HOSPITAL_ID_COL,
    INDICATOR_COL,
    INDICATOR_MASK_COL,
    PERSON_ID_COL,
    STAY_ID_COL,
)
from wardlens.functions.literals import typed_literal
from wardlens.operators.classify import cut_codes
from wardlens.operators.ordered import OrderedGroups, before, top_n_per_group
from wardlens.operators.rollup import distinct_stay_codes
from wardlens.operators.tally import count_indicators, explode_indicators
from wardlens.plans.stays import stay_table
from wardlens.rules import FLAGS, INDICATORS, STANDARD
from wardlens.rules.settings import collect_indicator_settings
from wardlens.sources.workspace import checkpoint


def coding_depth(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Compare each hospital's mean number of distinct truncated codes per stay with the overall mean.

    Where the depth is low, an indicator of 0 means "not charted" rather than "not present".
    """
    codes_df = distinct_stay_codes(patient, diagnosis, cut_codes).filter(
        col(CODE_COL) != ""
    )
    hospital_stats_df = checkpoint(
        stay_table(patient, diagnosis)
        .join(
            codes_df.groupBy(STAY_ID_COL).agg(count("*").alias("depth")),
            STAY_ID_COL,
            "left",
        )
        .fillna({"depth": 0})
        .groupBy(HOSPITAL_ID_COL)
        .agg(
            count("*").alias("stays"),
            count_if(col("depth") == 0).alias("uncoded_stays"),
            avg("depth").alias("mean_depth"),
            avg("burden").alias("mean_burden"),
            F.sum("depth").alias("codes"),
        )
    )
    overall_depth = hospital_stats_df.agg(F.sum("codes") / F.sum("stays")).scalar()
    return hospital_stats_df.withColumn(
        "depth_ratio", try_divide("mean_depth", overall_depth)
    ).drop("codes")


def find_chronic_gaps(stays: DataFrame, indicator_setting: DataFrame) -> DataFrame:
    """Find stays missing a chronic indicator that was set on an earlier stay of the same person.

    ``last_seen_stay`` is the latest earlier stay with the indicator and ``days_since`` the calendar
    days between the two admissions. A mild form superseded by its severe form is not a gap.
    """
    chronic_names = [
        name
        for name, is_chronic in collect_indicator_settings(
            indicator_setting, "chronic"
        ).items()
        if is_chronic
    ]
    chronic_mask = INDICATORS.at(
        f"{INDICATOR_MASK_COL} & {INDICATORS.bits(*chronic_names)}L"
    )
    last_seen = {
        name: before(F.max, expr(f"if({chronic_mask.any_sql(name)}, sighting, NULL)"))
        for name in chronic_mask.names
    }
    charted_mask_sql = FLAGS.translate_sql(
        INDICATORS, {i.name: i.any_of + i.unless for i in STANDARD.indicators}
    )
    timeline_df = stays.dropna(subset=[PERSON_ID_COL, ADMIT_TIME_COL]).selectExpr(
        PERSON_ID_COL,
        ADMIT_TIME_COL,
        STAY_ID_COL,
        INDICATOR_MASK_COL,
        f"{charted_mask_sql} AS charted",
        f"struct({ADMIT_TIME_COL}, {STAY_ID_COL}) AS sighting",
    )
    return (
        OrderedGroups.of(timeline_df, [PERSON_ID_COL], [ADMIT_TIME_COL, STAY_ID_COL])
        .scan(**last_seen)
        .select(
            STAY_ID_COL,
            ADMIT_TIME_COL,
            "charted",
            posexplode(array(*last_seen)).alias("position", "seen"),
        )
        .filter("seen IS NOT NULL AND getbit(charted, position) = 0")
        .select(
            STAY_ID_COL,
            typed_literal(INDICATORS.names, "array<string>")[col("position")].alias(
                INDICATOR_COL
            ),
            col("seen")[STAY_ID_COL].alias("last_seen_stay"),
            datediff(ADMIT_TIME_COL, col("seen")[ADMIT_TIME_COL]).alias("days_since"),
        )
    )


def sample_for_review(
    stays: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of stays with and without each indicator.

    The sampling key is a hash of the seed, indicator and stay id, so the sample is independent of
    input order and partitioning. ``weight`` is the number of stays each sampled stay represents.
    """
    stratum_cols = [INDICATOR_COL, "indicator_value"]
    stays = checkpoint(stays.select(STAY_ID_COL, INDICATOR_MASK_COL))
    stratum_sizes_df = count_indicators(stays).selectExpr(
        INDICATOR_COL,
        "stack(2, 1, cases, 0, stays - cases) AS (indicator_value, stratum_size)",
    )
    # Broadcast the stratum sizes: two strata per indicator give only 60 rows.
    population_df = explode_indicators(stays, STAY_ID_COL).join(
        broadcast(stratum_sizes_df), stratum_cols
    )
    population_df = population_df.withColumn(
        "lot", xxhash64(lit(seed), INDICATOR_COL, STAY_ID_COL) / 2.0**64 + 0.5
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))

    # Only the lowest keys are sampled, so filter before sorting. The threshold keeps an expected
    # 10 * per_stratum + 100 rows per stratum; the probability of keeping too few is below 1e-40.
    candidates_df = population_df.filter(
        col("lot") * col("stratum_size") <= 10 * per_stratum + 100
    )
    sample_df = top_n_per_group(
        candidates_df, stratum_cols, ["lot", STAY_ID_COL], per_stratum, place="draw"
    )
    return sample_df.select(
        *stratum_cols, "draw", STAY_ID_COL, "stratum_size", weight.alias("weight")
    )
