"""Care episodes and readmissions, computed in a single pass over each person's timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    DISCHARGE_TIME_COL,
    FLAG_MASK_COL,
    PERSON_ID_COL,
    STAY_ID_COL,
)
from wardlens.functions.times import days_between, hours_interval
from wardlens.operators.classify import with_indicator_mask
from wardlens.operators.ordered import OrderedGroups, after, before
from wardlens.operators.rollup import merge_flag_masks
from wardlens.rules import INDICATORS

TRANSFER_HOURS = 24


def build_care_episodes(
    stays: DataFrame, transfer_hours: int = TRANSFER_HOURS
) -> DataFrame:
    """Merge each person's overlapping stays and transfers into episodes, and profile each episode.

    A stay starts a new episode if it begins more than ``transfer_hours`` after all earlier stays
    have ended. If the discharge time is null or precedes admission, the admission time is used as
    the end time. ``episode_id`` is the ID of the episode's first stay.
    """
    stay_intervals = stays.dropna(subset=[PERSON_ID_COL, ADMIT_TIME_COL]).select(
        PERSON_ID_COL,
        STAY_ID_COL,
        ADMIT_TIME_COL,
        greatest(ADMIT_TIME_COL, DISCHARGE_TIME_COL).alias("ended"),
        FLAG_MASK_COL,
    )
    continues_episode = col(ADMIT_TIME_COL) <= col("in_care_until") + hours_interval(
        transfer_hours
    )
    new_episode_flag = when(continues_episode, 0).otherwise(1)
    episodes = (
        OrderedGroups.of(stay_intervals, [PERSON_ID_COL], [ADMIT_TIME_COL, STAY_ID_COL])
        .scanned(in_care_until=before(F.max, col("ended")))
        .scan(opened_before=before(F.sum, new_episode_flag))
        .groupBy(
            PERSON_ID_COL, (col("opened_before") + new_episode_flag).alias("episode")
        )
        .agg(
            min_by(STAY_ID_COL, struct(ADMIT_TIME_COL, STAY_ID_COL)).alias(
                "episode_id"
            ),
            count("*").alias("stays"),
            F.min(ADMIT_TIME_COL).alias("started"),
            F.max("ended").alias("ended"),
            merge_flag_masks(),
        )
    )
    return with_indicator_mask(episodes).select(
        "episode_id",
        PERSON_ID_COL,
        "stays",
        "started",
        "ended",
        INDICATORS.members().alias("indicators"),
    )


def flag_readmissions(
    stays: DataFrame, within_days: int = 30, transfer_hours: int = TRANSFER_HOURS
) -> DataFrame:
    """Match each live discharge to the person's next admission within ``within_days``, if any.

    Admissions up to ``transfer_hours`` after the discharge count as transfers and are ignored. This
    is a forward as-of join: discharges and admissions are ordered in one event timeline, and the
    next admission is the minimum over the admission events that follow each discharge.
    """
    is_discharge = col("is_discharge")
    discharged_alive = (col("died") == 0) & col("stay_days").isNotNull()
    events = (
        stays.dropna(subset=[PERSON_ID_COL, ADMIT_TIME_COL])
        .withColumn("is_discharge", explode(array(lit(False), lit(True))))
        .filter(~is_discharge | discharged_alive)
        .withColumn(
            "time",
            when(
                is_discharge, col(DISCHARGE_TIME_COL) + hours_interval(transfer_hours)
            ).otherwise(col(ADMIT_TIME_COL)),
        )
        .select(
            PERSON_ID_COL,
            "time",
            "is_discharge",
            STAY_ID_COL,
            "burden",
            DISCHARGE_TIME_COL,
        )
    )
    timeline = OrderedGroups.of(
        events, [PERSON_ID_COL], ["time", "is_discharge", STAY_ID_COL]
    )
    with_next_admission = timeline.scan(
        next=after(F.min, when(~is_discharge, struct("time", STAY_ID_COL, "burden")))
    )

    in_readmission_window = col("next.time") <= col(
        DISCHARGE_TIME_COL
    ) + hours_interval(24 * within_days)
    return (
        with_next_admission.filter(is_discharge)
        .withColumn("next", when(in_readmission_window, col("next")))
        .select(
            STAY_ID_COL,
            "burden",
            col("next").isNotNull().cast("int").alias("readmitted"),
            col(f"next.{STAY_ID_COL}").alias("readmission_stay"),
            col("next.burden").alias("readmission_burden"),
            days_between(col(DISCHARGE_TIME_COL), col("next.time")).alias("gap_days"),
        )
    )
