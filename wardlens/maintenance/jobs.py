"""Maintenance jobs that run on a data directory. Pass ``output_dir`` to resume or extend a previous run."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from wardlens.maintenance import deidentify, history
from wardlens.maintenance.backfill import MonthlyBackfill
from wardlens.maintenance.corrections import (
    IncrementalProfile,
    DiagnosisStore,
    compute_before_after_masks,
)
from wardlens.plans.stays import read_stay_table
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import new_result_dir

SECRET_ENV_VAR = "WARDLENS_EXPORT_SECRET"
_PROCESS_SECRET = secrets.token_hex(32)


def diagnosis_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored diagnoses and return the resulting table."""
    store = DiagnosisStore(spark, output_dir or new_result_dir(spark, "diagnoses"))
    store.create(read_table(spark, data_dir, "diagnosis"))
    store.merge(read_table(spark, data_dir, "diagnosis_change"))
    return store.read()


def profile_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored per-stay profile, recomputing only the corrected stays."""
    patient, diagnosis, changes = read_inputs(spark, data_dir, "diagnosis_change")
    profile = IncrementalProfile(
        patient, output_dir or new_result_dir(spark, "corrected-profile")
    )
    profile.create(diagnosis)
    profile.apply(changes)
    return profile.read()


def profile_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators each stay gains or loses from the pending corrections."""
    return history.diff_masks(
        compute_before_after_masks(*read_inputs(spark, data_dir, "diagnosis_change"))
    )


def profile_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each stay's profile so that a study can be reproduced as of any date."""
    versions = history.build_version_history(*read_inputs(spark, data_dir))
    return overwrite_table(
        versions, output_dir or new_result_dir(spark, "profile-history")
    )


def profile_as_loaded_on(
    spark: SparkSession, data_dir: str, day: str = "2014-12-31"
) -> DataFrame:
    """Return each stay's point-in-time indicators from the diagnoses loaded on or before ``day``."""
    return history.build_profile_as_of(*read_inputs(spark, data_dir), day)


def profile_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_before: str | None = "2014-01",
) -> DataFrame:
    """Backfill the stay table by month and return a summary of the stored months.

    If ``pause_before`` is set, a first run writes the months before it and a second run
    resumes from there.
    """
    stays = read_stay_table(spark, data_dir)
    folder = output_dir or new_result_dir(spark, "monthly-profile")
    if pause_before:
        MonthlyBackfill(spark, folder).run(stays, before=pause_before)
    backfill = MonthlyBackfill(spark, folder)
    backfill.run(stays)
    return backfill.summary()


def problem_list_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a problem list with repeatedly charted diagnoses deduplicated to one entry each."""
    problem_list = history.build_problem_list(read_table(spark, data_dir, "diagnosis"))
    return overwrite_table(
        problem_list, output_dir or new_result_dir(spark, "problem-list")
    )


def deidentified_profile_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Export pseudonymized stay profiles as CSV files.

    ``secret`` is passed from Python or read from ``WARDLENS_EXPORT_SECRET``. If neither is set, a random
    per-process secret is used, so the tokens can never be linked to an export from another process.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR) or _PROCESS_SECRET
    stays = read_stay_table(spark, data_dir)
    hospital = read_table(spark, data_dir, "hospital")
    return deidentify.export_deidentified(
        stays, hospital, secret, output_dir or new_result_dir(spark, "export")
    )
