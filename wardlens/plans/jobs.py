"""Profile jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.columns import STAY_ID_COL
from wardlens.operators.classify import full_codes
from wardlens.plans import code_systems, profile, variants
from wardlens.plans.lookup import look_up_stays
from wardlens.plans.publish import SNAPSHOT, build_snapshot
from wardlens.plans.stays import read_stay_table, with_indicator_columns
from wardlens.rules import PATIENT_SAFETY
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import new_result_dir


def comorbidity_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = SNAPSHOT,
) -> DataFrame:
    """Publish the 30 indicators for every patient row as a named snapshot, and return it sorted by stay id."""
    snapshot = build_snapshot(
        *read_inputs(spark, data_dir),
        output_dir or new_result_dir(spark, "profile"),
        name,
    )
    return profile.order_by_stay_id(snapshot, then_by="_metadata.file_name")


def snapshot_stay_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the snapshot sorted by stay id, and look up each claim's stay in it."""
    snapshot_dir = output_dir or new_result_dir(spark, "profile")
    overwrite_table(
        profile.build_sorted_profile(*read_inputs(spark, data_dir)), snapshot_dir
    )
    claims = select_required_columns(
        read_table(spark, data_dir, "billing_claim"),
        "billing_claim",
        "claimid",
        STAY_ID_COL,
    )
    return look_up_stays(claims, snapshot_dir, "claimid")


def stay_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stay id and truncated code of every usable diagnosis."""
    return profile.stay_codes(*read_inputs(spark, data_dir))


def code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the 41 flags each usable diagnosis sets."""
    return profile.code_flags(stay_codes(spark, data_dir))


def stay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each coded stay's 41 flags before they are combined into indicators."""
    return profile.stay_flags(*read_inputs(spark, data_dir))


def full_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each full code in use to its flags."""
    return code_systems.build_full_code_lookup(read_table(spark, data_dir, "diagnosis"))


def diagnosis_code_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split code fields into tokens and detect the code system of each."""
    return code_systems.classify_tokens(read_table(spark, data_dir, "diagnosis"))


def profile_full_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile from all full codes in each field, so that every rule can match."""
    return profile.comorbidity_profile(*read_inputs(spark, data_dir), read=full_codes)


def profile_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: one row per stay, with attributes, outcomes and indicators."""
    return with_indicator_columns(read_stay_table(spark, data_dir))


def profile_per_unit_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ICU stay separately."""
    return variants.build_unit_stay_profile(*read_inputs(spark, data_dir))


def profile_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which comorbidities were ever recorded for each person."""
    return variants.build_person_profile(*read_inputs(spark, data_dir))


def profile_without_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stays, excluding codes charted as the primary diagnosis."""
    return variants.build_profile_without_primary(*read_inputs(spark, data_dir))


def profile_drg_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stays, excluding conditions that the billed DRG identifies as the reason for the stay."""
    return variants.build_drg_screened_profile(
        *read_inputs(spark, data_dir, "billing_claim", "indicator_setting")
    )


def profile_revised_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stays from full codes using the patient-safety indicator set."""
    return profile.stay_indicators(
        *read_inputs(spark, data_dir), read=full_codes, rules=PATIENT_SAFETY
    )


def profile_first_day(
    spark: SparkSession, data_dir: str, window_hours: int = 24
) -> DataFrame:
    """Profile stays as of ``window_hours`` after the first unit admission, to avoid data leakage in models."""
    return variants.build_first_day_profile(*read_inputs(spark, data_dir), window_hours)


def late_onset_indicators(
    spark: SparkSession, data_dir: str, window_hours: int = 48
) -> DataFrame:
    """List the indicators that appear only later in a stay, and so may be complications."""
    return variants.find_late_onset_indicators(
        *read_inputs(spark, data_dir), window_hours
    )


def profile_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stays from the conditions that were still active at discharge, for planning aftercare."""
    return variants.build_discharge_profile(*read_inputs(spark, data_dir))


def profile_with_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 365
) -> DataFrame:
    """Profile each stay together with the person's prior stays in the lookback window."""
    return variants.build_lookback_profile(
        read_stay_table(spark, data_dir), lookback_days
    )


def profile_from_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stays from their final claims."""
    patient = read_table(spark, data_dir, "patient")
    claims = read_table(spark, data_dir, "billing_claim")
    return code_systems.build_claims_profile(patient, claims)


def profile_via_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stays after translating the diagnoses that have only ICD-10 codes."""
    return code_systems.build_crosswalk_profile(
        *read_inputs(spark, data_dir, "code_dictionary")
    )
