"""Tests for the command-line interface."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    make_diagnosis,
    make_unit_stay,
    write_file,
    write_tables,
)
from wardlens.cli import discover_jobs, main


@pytest.fixture
def small_dir(tmp_path):
    patient = [
        make_unit_stay(1, 10, "a", age="17", hospitaladmittime=at()),
        make_unit_stay(2, 20, "b", age="60", hospitaladmittime=at()),
    ]
    return write_tables(
        tmp_path / "data",
        patient=patient,
        diagnosis=[make_diagnosis(1, 1, "042"), make_diagnosis(2, 2, "428.0")],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_run_accepts_job_parameters_as_options(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "cohort")
    main(
        [
            "run",
            "heart_failure_cohort",
            small_dir,
            "--min-age",
            "16",
            "--required",
            "aids",
            "--save",
            output_path,
        ],
        spark,
    )
    assert_same_rows(spark.read.parquet(output_path), [("a", 10, at(), 17, 1, 1)])
    assert capsys.readouterr().out == "1 rows\n"


def test_stream_resumes_from_output_dir(spark, small_dir, tmp_path, capsys):
    command = [
        "stream",
        "alerts",
        str(tmp_path / "feeds"),
        str(tmp_path / "out"),
        "--data-dir",
        small_dir,
    ]
    for i, code in enumerate(["042", "042", "311"]):
        write_file(
            tmp_path / "feeds" / "diagnosis" / f"{i}.parquet",
            "diagnosis",
            [make_diagnosis(i, 1, code)],
        )
        main(command, spark)
    assert capsys.readouterr().out == "1 rows\n1 rows\n2 rows\n"


def test_missing_input_prints_error_and_exits_nonzero(spark, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["schema"], spark)
    assert (
        exc_info.value.code == 1
        and "schema public does not exist" in capsys.readouterr().err
    )


def test_export_secret_is_not_a_cli_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "deidentified_profile_export", "--help"])
    assert "--secret" not in capsys.readouterr().out


def test_lookup_finds_stays_in_stored_snapshot(spark, small_dir, tmp_path, capsys):
    main(
        [
            "run",
            "comorbidity_profile",
            small_dir,
            "--output-dir",
            str(tmp_path / "profile"),
        ],
        spark,
    )
    main(["--show", "5", "lookup", str(tmp_path / "profile"), "10", "11"], spark)
    assert capsys.readouterr().out.count("[aids]") == 1
