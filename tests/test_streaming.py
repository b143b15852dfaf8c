"""Interrupt each streaming job mid-batch, restart it, and compare its output with a brute-force reference."""

import os
import shutil
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from tests.support import awkward
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import stop_at_write
from tests.support.reads import files_read
from tests.support.tables import (
    at,
    make_diagnosis,
    session_settings,
    make_unit_stay,
    write_file,
)
from wardlens.maintenance.sql import PROFILE_INCREMENTAL_REFRESH
from wardlens.plans.sql import STAY_INDICATORS
from wardlens.rules import STANDARD
from wardlens.sources.blocks import IDS_PER_BLOCK_SETTING
from wardlens.sources.folder import read_table
from wardlens.streaming.admissions import AdmissionFlags
from wardlens.streaming.alerts import FlagAlerts
from wardlens.streaming.daily_counts import DailyFlagCounts
from wardlens.streaming.feeds import first_deliveries, read_feed
from wardlens.streaming.ingest import DiagnosisIngest
from wardlens.streaming.profiles import LiveCorrections, LiveProfile

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_BATCHES = 3
TABLES = awkward.generate_tables(seed=1)
DIAGNOSES = list({row["diagnosisid"]: row for row in TABLES["diagnosis"]}.values())
STAY_ID_BY_UNIT = {
    row["patientunitstayid"]: row["patienthealthsystemstayid"]
    for row in TABLES["patient"]
}


def get_truncated_code(row) -> str:
    return (row["icd9code"] or "")[:5].strip(", ")


def get_flags(row) -> set[str]:
    return {
        rule.flag
        for rule in STANDARD.rules
        for low, high in rule.spans
        if low <= get_truncated_code(row) <= high
    }


def get_stay_id(row):
    return STAY_ID_BY_UNIT.get(row["patientunitstayid"])


def is_late(row, hours) -> bool:
    return row["chartedtime"] is not None and row["loadedtime"] - row[
        "chartedtime"
    ] > timedelta(hours=hours)


@pytest.fixture
def patient(spark, awkward_dir):
    return read_table(spark, awkward_dir, "patient")


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job on empty feeds, then on three batches, failing the second before it writes ``failing_table``."""

    def run(job_factory, failing_table, *tables):
        def write_batch(batch_id):
            for table in tables:
                write_file(
                    tmp_path / table / f"{batch_id}.parquet",
                    table,
                    TABLES[table][batch_id::NUM_BATCHES],
                )

        def process_available():
            job = job_factory(str(tmp_path / "out"))
            job.start(
                *[read_feed(spark, str(tmp_path / table), table, 1) for table in tables]
            ).awaitTermination()

        for table in tables:
            (tmp_path / table).mkdir()
        process_available()
        write_batch(0)
        process_available()
        write_batch(1)
        with stop_at_write(failing_table, 2):
            process_available()
        write_batch(2)
        process_available()
        return job_factory(str(tmp_path / "out"))

    return run


def test_ingest(replay, patient):
    job = replay(
        lambda output_dir: DiagnosisIngest(patient, output_dir),
        "quarantine",
        "diagnosis",
    )
    valid_rows, quarantined_rows = [], []
    for row in DIAGNOSES:
        if row["patientunitstayid"] not in STAY_ID_BY_UNIT:
            quarantined_rows.append((row["diagnosisid"], "unknown_unit"))
        elif not row["icd9code"]:
            quarantined_rows.append((row["diagnosisid"], "empty_code"))
        else:
            valid_rows.append(
                (
                    row["diagnosisid"],
                    get_stay_id(row),
                    get_truncated_code(row),
                    is_late(row, 24),
                )
            )
    assert_same_rows(job.read(), valid_rows)
    assert_same_rows(
        job.quarantined().select("diagnosisid", "reason"), quarantined_rows
    )


def test_live_profile(replay, patient, awkward_dir):
    job = replay(
        lambda output_dir: LiveProfile(patient, output_dir), "profile", "diagnosis"
    )
    assert_matches_sql(job.read(), STAY_INDICATORS, awkward_dir)


def test_live_corrections(spark, replay, patient, awkward_dir):
    diagnosis = read_table(spark, awkward_dir, "diagnosis")
    job = replay(
        lambda output_dir: LiveCorrections(patient, diagnosis, output_dir),
        "profile",
        "diagnosis_change",
    )
    assert_matches_sql(job.read(), PROFILE_INCREMENTAL_REFRESH, awkward_dir)


def test_alerts_are_emitted_by_first_matching_batch(replay, patient):
    job = replay(
        lambda output_dir: FlagAlerts(patient, output_dir), "alerts", "diagnosis"
    )
    first_matches = {}
    for batch_id in range(NUM_BATCHES):
        for row in sorted(
            TABLES["diagnosis"][batch_id::NUM_BATCHES],
            key=lambda row: row["diagnosisid"],
        ):
            for flag in get_flags(row):
                first_matches.setdefault((get_stay_id(row), flag), row["diagnosisid"])
    assert_same_rows(
        job.read(),
        [
            (stay_id, flag, diagnosis_id)
            for (stay_id, flag), diagnosis_id in first_matches.items()
            if stay_id is not None
        ],
    )


def test_daily_counts(replay, patient):
    job = replay(
        lambda output_dir: DailyFlagCounts(patient, output_dir),
        "daily_counts",
        "diagnosis",
    )
    stays_by_day_and_flag = defaultdict(list)
    excluded_rows = []
    for row in DIAGNOSES:
        if row["chartedtime"] is None or is_late(row, 168):
            excluded_rows.append(
                (row["diagnosisid"], "late" if row["chartedtime"] else "undated")
            )
        elif get_stay_id(row) is not None:
            for flag in get_flags(row):
                stays_by_day_and_flag[row["chartedtime"].date(), flag].append(
                    get_stay_id(row)
                )
    assert_same_rows(
        job.read(),
        [(*key, len(ids), len(set(ids))) for key, ids in stays_by_day_and_flag.items()],
    )
    assert_same_rows(job.set_aside().select("diagnosisid", "reason"), excluded_rows)


def test_admission_flags_are_independent_of_arrival_order(spark, replay):
    job = replay(
        lambda output_dir: AdmissionFlags(spark, output_dir),
        "units",
        "patient",
        "diagnosis",
    )
    admit_times = {
        row["patientunitstayid"]: row["unitadmittime"]
        for row in TABLES["patient"]
        if row["unitadmittime"]
    }
    flags_by_unit = {unit: [] for unit in admit_times}
    for row in DIAGNOSES:
        unit, charted_time = row["patientunitstayid"], row["chartedtime"]
        if (
            unit in admit_times
            and charted_time
            and timedelta(hours=-1)
            <= charted_time - admit_times[unit]
            <= timedelta(hours=24)
        ):
            flags_by_unit[unit].append(get_flags(row))
    assert_same_rows(
        job.read(),
        [
            (unit, len(flags), sorted(set().union(*flags)))
            for unit, flags in flags_by_unit.items()
        ],
    )
    assert (
        not {row.patientunitstayid for row in job.waiting().collect()}
        & STAY_ID_BY_UNIT.keys()
    )


def test_admission_flags_deduplicate_diagnoses_once_per_batch(
    spark, tmp_path, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda: call_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        "wardlens.streaming.admissions.first_deliveries",
        lambda *tables: first_deliveries(*tables).filter(counting_udf()),
    )
    rows = {
        "patient": [make_unit_stay(1, 1, unitadmittime=at())],
        "diagnosis": [make_diagnosis(1, 1, "042", chartedtime=at())] * 2,
    }
    for table in rows:
        write_file(tmp_path / table / "0.parquet", table, rows[table])
    job = AdmissionFlags(spark, str(tmp_path / "out"))
    job.start(
        *[read_feed(spark, str(tmp_path / table), table) for table in rows]
    ).awaitTermination()
    assert_same_rows(job.read(), [(1, 1, ["aids"])])
    assert call_count.value == 1


def test_running_job_processes_new_files(spark, tmp_path):
    patient = spark.createDataFrame(
        [(1, 10)], "patientunitstayid bigint, patienthealthsystemstayid bigint"
    )
    (tmp_path / "feed").mkdir()
    job = LiveProfile(patient, str(tmp_path / "out"))
    query = job.start(
        read_feed(spark, str(tmp_path / "feed"), "diagnosis"), every="100 milliseconds"
    )
    results = []
    try:
        for batch_id, code in enumerate(["250.13", "250.60", "250.13"]):
            write_file(
                tmp_path / "arriving.parquet",
                "diagnosis",
                [make_diagnosis(batch_id, 1, code)],
            )
            (tmp_path / "arriving.parquet").rename(
                tmp_path / "feed" / f"{batch_id}.parquet"
            )
            while not (
                tmp_path / "out" / "progress" / "commits" / str(batch_id)
            ).exists():
                query.processAllAvailable()
            results.append(
                tuple(
                    job.read()
                    .select("diabetes_uncomplicated", "diabetes_complicated")
                    .first()
                )
            )
    finally:
        query.stop()
    assert results == [(1, 0), (0, 1), (0, 1)]


@pytest.mark.parametrize("job_class", [DiagnosisIngest, FlagAlerts])
def test_rejects_existing_tables_without_checkpoint(
    spark, patient, tmp_path, job_class
):
    write_file(
        tmp_path / "feed" / "0.parquet", "diagnosis", [make_diagnosis(1, 1, "042")]
    )
    feed = read_feed(spark, str(tmp_path / "feed"), "diagnosis")
    job_class(patient, str(tmp_path / "out")).start(feed).awaitTermination()
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(RuntimeError, match="lost its progress"):
        job_class(patient, str(tmp_path / "restored")).start(feed)


@pytest.mark.parametrize(
    ("job_class", "batches"),
    [
        (FlagAlerts, 30),
        (DiagnosisIngest, 6),
        (LiveProfile, 6),
        (DailyFlagCounts, 6),
        (AdmissionFlags, 6),
    ],
)
def test_reads_per_batch_stay_constant_as_history_grows(
    spark, tmp_path, job_class, batches
):
    """Each batch has ten new unit stays and diagnoses, plus a duplicate diagnosis from the first batch."""
    read_metrics = []

    class InstrumentedJob(job_class):
        def process(self, batch, version):
            with files_read() as rows_per_file:
                super().process(batch, version)
            read_metrics.append((len(rows_per_file), sum(rows_per_file.values())))

    units = [make_unit_stay(i, i, unitadmittime=at()) for i in range(10 * batches)]
    for batch_id in range(batches):
        rows = [
            make_diagnosis(i, i, "042", chartedtime=at())
            for i in (0, *range(10 * batch_id, 10 * batch_id + 10))
        ]
        write_file(
            tmp_path / "diagnosis" / f"{batch_id:02d}.parquet", "diagnosis", rows
        )
        write_file(
            tmp_path / "patient" / f"{batch_id:02d}.parquet",
            "patient",
            units[10 * batch_id : 10 * batch_id + 10],
        )
        for table in ("patient", "diagnosis"):
            os.utime(
                tmp_path / table / f"{batch_id:02d}.parquet",
                (batch_id + 1, batch_id + 1),
            )

    has_patient_feed = job_class is AdmissionFlags
    feeds = [
        read_feed(spark, str(tmp_path / table), table, 1)
        for table in ["patient"] * has_patient_feed + ["diagnosis"]
    ]
    with session_settings(
        spark, {IDS_PER_BLOCK_SETTING: "10", "spark.sql.shuffle.partitions": "1"}
    ):
        job = InstrumentedJob(
            (
                spark
                if has_patient_feed
                else spark.read.parquet(str(tmp_path / "patient"))
            ),
            str(tmp_path / "out"),
        )
        job.start(*feeds).awaitTermination()
    assert (
        len(read_metrics) == batches
        and set(read_metrics[1:]) == {read_metrics[1]}
        and read_metrics[1][1] <= 50
    )
    assert job.read().count() == (1 if job_class is DailyFlagCounts else len(units))


def test_later_batches_use_reloaded_patients(spark, tmp_path):
    for i in (1, 2):
        write_file(
            tmp_path / "patient" / f"{i}.parquet",
            "patient",
            [make_unit_stay(1000 * i, i)],
        )
        write_file(
            tmp_path / "feed" / f"{i}.parquet",
            "diagnosis",
            [make_diagnosis(i, 1000 * i, "042")],
        )
        job = FlagAlerts(
            spark.read.parquet(str(tmp_path / "patient")), str(tmp_path / "out")
        )
        job.reload_patients()
        job.start(
            read_feed(spark, str(tmp_path / "feed"), "diagnosis")
        ).awaitTermination()
    assert_same_rows(job.read(), [(1, "aids", 1), (2, "aids", 2)])
