"""Profile variants that use a different grain or a different subset of diagnoses.

All variants merge flags before applying severity suppression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from wardlens.columns import (
    ADMIT_TIME_COL,
    CHARTED_TIME_COL,
    CODE_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    INDICATOR_COL,
    INDICATOR_MASK_COL,
    PERSON_ID_COL,
    PRIORITY_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
    UNIT_ADMIT_TIME_COL,
)
from wardlens.functions.codes import is_primary
from wardlens.functions.times import hours_interval
from wardlens.operators.classify import (
    extract_flagged_codes,
    select_indicators,
    with_indicator_mask,
)
from wardlens.operators.ordered import OrderedGroups, after, before
from wardlens.operators.rollup import (
    get_final_claims,
    build_agg_exprs,
    aggregate_by_stay_indicator,
    roll_up,
    distinct_stay_ids,
    stays_with_flags,
    merge_flag_masks,
    units_with_flags,
)
from wardlens.operators.spans import with_span_mask
from wardlens.rules import INDICATORS
from wardlens.rules.settings import collect_indicator_settings
from wardlens.sources.schemas import select_required_columns


def _build_stay_profile(flags_df: DataFrame, patient: DataFrame) -> DataFrame:
    """Derive indicators for every stay from its flag masks in ``flags_df``."""
    return select_indicators(
        distinct_stay_ids(patient).join(
            flags_df.groupBy(STAY_ID_COL).agg(merge_flag_masks()), STAY_ID_COL, "left"
        ),
        STAY_ID_COL,
    )


def _compute_cutoffs(patient: DataFrame, window_hours: int) -> DataFrame:
    """Compute each stay's ``cutoff``: its first unit admission time plus ``window_hours``, or null if unknown."""
    unit_stays_df = select_required_columns(
        patient, "patient", STAY_ID_COL, UNIT_ADMIT_TIME_COL
    ).filter(col(STAY_ID_COL).isNotNull())
    return unit_stays_df.groupBy(STAY_ID_COL).agg(
        (F.min(UNIT_ADMIT_TIME_COL) + hours_interval(window_hours)).alias("cutoff")
    )


def build_unit_stay_profile(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Profile each unit stay using only its own diagnoses."""
    return select_indicators(
        units_with_flags(patient, diagnosis, STAY_ID_COL), UNIT_STAY_ID_COL, STAY_ID_COL
    )


def build_person_profile(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Profile each person across all their patient rows and count their distinct stays."""
    persons_df = (
        units_with_flags(patient, diagnosis, PERSON_ID_COL, STAY_ID_COL)
        .filter(col(PERSON_ID_COL).isNotNull())
        .groupBy(PERSON_ID_COL)
        .agg(count_distinct(STAY_ID_COL).alias("stays"), merge_flag_masks())
    )
    return select_indicators(persons_df, PERSON_ID_COL, "stays")


def build_profile_without_primary(
    patient: DataFrame, diagnosis: DataFrame
) -> DataFrame:
    """Profile each stay, excluding codes charted as primary at any point in that stay."""
    codes_df = extract_flagged_codes(diagnosis, PRIORITY_COL).withColumn(
        "is_primary", is_primary(col(PRIORITY_COL))
    )
    stay_codes_df = roll_up(
        codes_df, patient, by=[CODE_COL, FLAG_MASK_COL], is_primary=bool_or
    )
    return _build_stay_profile(stay_codes_df.filter(~col("is_primary")), patient)


def build_drg_screened_profile(
    patient: DataFrame,
    diagnosis: DataFrame,
    billing_claim: DataFrame,
    indicator_setting: DataFrame,
) -> DataFrame:
    """Profile each stay, excluding indicators that the final claim's DRG identifies as the reason for the stay.

    ``screened`` counts the excluded indicators. Excluding a severe form does not restore the
    mild form it suppressed.
    """
    drg_ranges = [
        (bounds[0], bounds[1], INDICATORS.bits(name))
        for name, ranges in collect_indicator_settings(
            indicator_setting, "drgscreen"
        ).items()
        for bounds in ranges
        if bounds is not None and None not in tuple(bounds)
    ]
    stays = with_indicator_mask(stays_with_flags(patient, diagnosis))
    stays_with_drg_df = with_span_mask(
        stays.join(get_final_claims(billing_claim, "drg"), STAY_ID_COL, "left"),
        "drg",
        drg_ranges,
        "reasons",
    )
    return stays_with_drg_df.select(
        STAY_ID_COL,
        "drg",
        expr(f"bit_count({INDICATOR_MASK_COL} & reasons) AS screened"),
        *INDICATORS.at(f"{INDICATOR_MASK_COL} & ~reasons").dense(),
    )


def build_first_day_profile(
    patient: DataFrame, diagnosis: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Profile each stay using diagnoses charted up to ``window_hours`` after its first unit admission."""
    first_charted_df = roll_up(
        extract_flagged_codes(diagnosis, CHARTED_TIME_COL),
        patient,
        by=[FLAG_MASK_COL],
        chartedtime=F.min,
    )
    flags_at_cutoff_df = (
        _compute_cutoffs(patient, window_hours)
        .join(first_charted_df, STAY_ID_COL, "left")
        .withColumn(
            FLAG_MASK_COL,
            when(col(CHARTED_TIME_COL) <= col("cutoff"), col(FLAG_MASK_COL)),
        )
        .groupBy(STAY_ID_COL, "cutoff")
        .agg(merge_flag_masks())
    )
    return select_indicators(flags_at_cutoff_df, STAY_ID_COL, "cutoff")


def find_late_onset_indicators(
    patient: DataFrame, diagnosis: DataFrame, window_hours: int = 48
) -> DataFrame:
    """Return indicators first charted more than ``window_hours`` after the stay's first unit admission.

    These may be complications of the stay rather than comorbidities. An indicator is excluded if
    any of its diagnoses has a null charted time, since that diagnosis could precede the cutoff.
    """
    codes_df = extract_flagged_codes(diagnosis, CHARTED_TIME_COL).withColumn(
        "undated", col(CHARTED_TIME_COL).isNull()
    )
    agg_funcs = {CHARTED_TIME_COL: F.min, "undated": bool_or}
    return (
        aggregate_by_stay_indicator(
            roll_up(codes_df, patient, by=[FLAG_MASK_COL], **agg_funcs),
            *build_agg_exprs(agg_funcs),
        )
        .join(_compute_cutoffs(patient, window_hours), STAY_ID_COL)
        .filter(~col("undated") & (col(CHARTED_TIME_COL) > col("cutoff")))
        .select(
            STAY_ID_COL,
            INDICATOR_COL,
            "cutoff",
            col(CHARTED_TIME_COL).alias("first_charted"),
        )
    )


def build_discharge_profile(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Profile each stay using codes whose latest record in that stay is marked active upon discharge.

    Null charted times sort first, and ties are broken by the highest diagnosis ID.
    """
    record_cols = (CHARTED_TIME_COL, DIAGNOSIS_ID_COL, "activeupondischarge")
    codes_df = extract_flagged_codes(diagnosis, *record_cols).withColumn(
        "latest", struct(*record_cols)
    )
    stay_codes_df = roll_up(
        codes_df, patient, by=[CODE_COL, FLAG_MASK_COL], latest=F.max
    )
    return _build_stay_profile(
        stay_codes_df.filter("latest.activeupondischarge"), patient
    )


def build_lookback_profile(stays: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Profile each row of the stay table together with the person's prior stays in the lookback window.

    A prior stay was admitted strictly earlier, by at most ``lookback_days``. To avoid a self-join,
    each stay emits a start event at admission and an expiry event when it leaves the lookback
    window. Each person's events are bucketed into periods of ``lookback_days``. A stay's prior
    stays are then those that start before it, or expire after it, within its period.
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    # On timestamp ties, lookup events sort before start and expiry events.
    lookup_event, start_event, expiry_event = 0, 1, 2
    event_type = col("step")
    has_person_and_admit_time = (
        col(PERSON_ID_COL).isNotNull() & col(ADMIT_TIME_COL).isNotNull()
    )
    event_time = when(
        event_type == expiry_event,
        col(ADMIT_TIME_COL) + hours_interval(24 * lookback_days),
    ).otherwise(col(ADMIT_TIME_COL))
    period = floor(unix_date(to_date(event_time)) / lookback_days)
    event_types = explode(
        sequence(
            lit(lookup_event),
            when(has_person_and_admit_time, expiry_event).otherwise(lookup_event),
        )
    )
    events_df = stays.withColumn("step", event_types).select(
        PERSON_ID_COL,
        period.alias("period"),
        event_time.alias("time"),
        "step",
        STAY_ID_COL,
        FLAG_MASK_COL,
    )
    running_aggs_df = OrderedGroups.of(
        events_df, [PERSON_ID_COL, "period"], ["time", "step", STAY_ID_COL]
    ).scan(
        begun=before(F.sum, when(event_type == start_event, 1)),
        begun_flags=before(bit_or, when(event_type == start_event, col(FLAG_MASK_COL))),
        expiring=after(F.sum, when(event_type == expiry_event, 1)),
        expiring_flags=after(
            bit_or, when(event_type == expiry_event, col(FLAG_MASK_COL))
        ),
    )
    merged_flags_df = running_aggs_df.filter(event_type == lookup_event).selectExpr(
        STAY_ID_COL,
        "begun + expiring AS prior_stays",
        f"{FLAG_MASK_COL} | begun_flags | expiring_flags AS {FLAG_MASK_COL}",
    )
    return select_indicators(merged_flags_df, STAY_ID_COL, "prior_stays")
