"""Tests for corrections, backfills and exports: incremental runs, idempotency and failure recovery."""

import hmac
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.failures import stop_at_write
from tests.support.reads import files_read
from tests.support.tables import (
    make_change,
    make_diagnosis,
    session_settings,
    make_unit_stay,
    write_tables,
)
from wardlens.maintenance import corrections, jobs, sql
from wardlens.maintenance.backfill import MonthlyBackfill
from wardlens.maintenance.corrections import IncrementalProfile, DiagnosisStore
from wardlens.maintenance.deidentify import deidentify_stays
from wardlens.maintenance.history import build_problem_list, diff_snapshots
from wardlens.plans.profile import comorbidity_profile
from wardlens.plans.sql import COMORBIDITY_PROFILE, PROFILE_PER_STAY
from wardlens.plans.stays import read_stay_table
from wardlens.rules import INDICATORS
from wardlens.sources.blocks import IDS_PER_BLOCK_SETTING
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.tables import read_stored_table


def test_change_feed_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    _, diagnosis, changes = read_inputs(spark, awkward_dir, "diagnosis_change")
    for batch_filter in (
        "changeid >= 300",
        "changeid < 100",
        "changeid BETWEEN 100 AND 299",
        "true",
    ):
        store = DiagnosisStore(spark, tmp_path)
        store.create(diagnosis)
        store.merge(changes.filter(batch_filter))
    assert_matches_sql(store.read(), sql.DIAGNOSIS_CHANGE_MERGE, awkward_dir)


def test_refresh_rewrites_only_affected_stays(spark, tmp_path):
    entries = [
        (1, "250.13"),
        (1, "250.60"),
        (2, "428.0"),
        (4, "311"),
        (4, "311"),
        (5, "042"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        patient=[make_unit_stay(i, i) for i in range(1, 6)],
        diagnosis=[make_diagnosis(i, *entry) for i, entry in enumerate(entries)],
        diagnosis_change=[
            make_change(1, 1, "D"),
            make_change(2, 2, "U", 3, "428.0"),
            make_change(3, 3, "D"),
        ],
    )
    with session_settings(spark, {IDS_PER_BLOCK_SETTING: "1"}):
        profile = jobs.profile_incremental_refresh(spark, data_dir, str(tmp_path))
    stay_indicators = profile.withColumn(INDICATORS.column, INDICATORS.packed()).select(
        profile.columns[0], INDICATORS.members()
    )
    assert dict(stay_indicators.collect()) == {
        1: ["diabetes_uncomplicated"],
        2: [],
        3: ["congestive_heart_failure"],
        4: ["depression"],
        5: ["aids"],
    }
    assert {
        row[0]
        for row in read_stored_table(spark, tmp_path / "profile").dropna().collect()
    } == {1, 2, 3, 4}


def test_refresh_reads_only_affected_blocks_despite_skewed_unit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        patient=[make_unit_stay(i, i) for i in range(3000)],
        diagnosis=[make_diagnosis(i, i if i % 3 else 0, "042") for i in range(3000)],
        diagnosis_change=[
            make_change(i, 1500 + i, "U", 2900, "311") for i in range(20)
        ],
    )
    patient, diagnosis, changes = read_inputs(spark, data_dir, "diagnosis_change")
    with session_settings(spark, {IDS_PER_BLOCK_SETTING: "100"}):
        IncrementalProfile(patient, tmp_path).create(diagnosis)
    with files_read() as row_counts:
        profile = IncrementalProfile(patient, tmp_path)
        profile.apply(changes)
    assert {file.parent.name for file in row_counts} == {
        f"block_of_100={block}" for block in (0, 15, 29)
    }
    assert tuple(profile.read().groupBy().sum("aids", "depression").first()) == (
        2001 - 13,
        1,
    )


def test_refresh_joins_and_recomputes_only_changed_rows_in_block(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        patient=[make_unit_stay(i, i) for i in range(300)],
        diagnosis=[make_diagnosis(i, i, "042") for i in range(300)] * 2,
        diagnosis_change=[make_change(1, 7, "U", 8, "311")],
    )
    patient, diagnosis, changes = read_inputs(spark, data_dir, "diagnosis_change")
    profile = IncrementalProfile(patient, tmp_path)
    profile.create(diagnosis)
    with (
        patch.object(corrections, "_overlaid", wraps=corrections._overlaid) as join_spy,
        patch.object(
            corrections, "_profile_rows", wraps=corrections._profile_rows
        ) as recompute_spy,
    ):
        profile.apply(changes)
    assert_same_rows(join_spy.call_args.args[0].select("diagnosisid"), [(7,), (7,)])
    assert_same_rows(
        recompute_spy.call_args.args[0].select("patienthealthsystemstayid").distinct(),
        [(7,), (8,)],
    )
    assert tuple(
        profile.read().selectExpr("count(*)", "sum(aids)", "sum(depression)").first()
    ) == (300, 299, 1)


def test_refresh_recovers_from_failure_between_merge_and_upsert(
    spark, awkward_dir, tmp_path
):
    patient, diagnosis, changes = read_inputs(spark, awkward_dir, "diagnosis_change")
    profile = IncrementalProfile(patient, tmp_path)
    profile.create(diagnosis)
    with stop_at_write("profile", 1):
        profile.apply(changes.filter("changeid < 250"))
    for _ in range(2):
        refreshed = jobs.profile_incremental_refresh(spark, awkward_dir, tmp_path)
        assert_matches_sql(refreshed, sql.PROFILE_INCREMENTAL_REFRESH, awkward_dir)


def test_problem_list_yields_same_profile_as_raw_diagnoses(spark, awkward_dir):
    patient, diagnosis = read_inputs(spark, awkward_dir)
    assert_matches_sql(
        comorbidity_profile(patient, build_problem_list(diagnosis)),
        COMORBIDITY_PROFILE,
        awkward_dir,
    )


def test_backfill_skips_completed_months_and_rewrites_partial_months(
    spark, awkward_dir, tmp_path
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    stays = read_stay_table(spark, awkward_dir)
    completed_months = MonthlyBackfill(spark, tmp_path).run(stays, before="2014-01")
    completed_mtimes = get_file_mtimes()
    interrupted_months = MonthlyBackfill(spark, tmp_path).run(stays, before="2014-04")
    next(tmp_path.glob("part-00000001-*/_SUCCESS")).unlink()

    backfill = MonthlyBackfill(spark, tmp_path)
    resumed_months = backfill.run(stays, months_per_wave=2)
    assert completed_months == ["2013-02", "2013-03"] and interrupted_months == [
        "2014-02",
        "2014-03",
    ]
    assert resumed_months == [
        *interrupted_months,
        "2014-04",
        "2015-01",
        "2015-03",
        "unknown",
    ]
    assert completed_mtimes.items() <= get_file_mtimes().items()
    assert backfill.run(stays) == []
    assert_matches_sql(
        MonthlyBackfill(spark, tmp_path).read().drop("admit_month"),
        PROFILE_PER_STAY,
        awkward_dir,
    )


# These are dummy secrets used only in tests.
@pytest.mark.parametrize("secret", ["made-up secret", "longer than a block " * 5])
def test_export_tokens_are_hmacs_and_rare_groups_are_masked(
    spark, data_dir, tmp_path, secret
):
    def compute_token(text):
        return text and hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()

    export = jobs.deidentified_profile_export(
        spark, data_dir, str(tmp_path / "out"), secret=secret
    )
    dtypes, rows = run_sql(sql.EXPORT_BEFORE_PSEUDONYMS, data_dir)
    assert export.dtypes == dtypes
    assert_same_rows(
        export,
        [
            (compute_token(stay_id), compute_token(person_id), *rest)
            for stay_id, person_id, *rest in rows
        ],
    )
    for file in Path(tmp_path / "out").rglob("*.csv"):
        assert file.read_text().startswith("stay_token,person_token,")


def test_export_is_idempotent_and_recovers_from_partial_write(
    spark, awkward_dir, tmp_path
):
    expected = jobs.deidentified_profile_export(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    next(tmp_path.glob("part-*/_SUCCESS")).unlink()
    for _ in range(2):
        assert_same_rows(
            jobs.deidentified_profile_export(spark, awkward_dir, str(tmp_path)),
            expected,
        )


def test_snapshot_diff_matches_pending_corrections(spark, awkward_dir):
    old_profile = comorbidity_profile(*read_inputs(spark, awkward_dir))
    new_profile = jobs.profile_incremental_refresh(spark, awkward_dir)
    assert_matches_sql(
        diff_snapshots(old_profile, new_profile), sql.PROFILE_SNAPSHOT_DIFF, awkward_dir
    )


def test_secret_does_not_leak_into_query_plan(spark, awkward_dir):
    stays = read_stay_table(spark, awkward_dir)
    hospital = read_table(spark, awkward_dir, "hospital")
    secret = "made-up secret"
    deidentified = deidentify_stays(stays, hospital, secret)
    deidentified.collect()
    plan = deidentified._jdf.queryExecution().toString().lower()
    for pad in (0x00, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in secret.encode()).hex() not in plan
    assert secret not in plan
    with pytest.raises(ValueError, match="secret"):
        deidentify_stays(stays, hospital, "")
