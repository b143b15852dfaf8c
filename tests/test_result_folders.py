"""Test jobs run without an output directory on a cluster that uses Spark's default warehouse directory name."""

import pytest

from wardlens.cli import discover_jobs
from wardlens.sources.workspace import CHECKPOINT_SETTING

STORING_JOBS = [
    "approx_persons_by_indicator",
    "comorbidity_clusters",
    "comorbidity_profile",
    "deidentified_profile_export",
    "diagnosis_attrition",
    "diagnosis_change_merge",
    "diagnosis_export_import",
    "newer_code_rule_derivation",
    "profile_custom_rules",
    "problem_list_compaction",
    "profile_incremental_refresh",
    "profile_monthly_backfill",
    "profile_version_history",
    "sink_materialize",
    "snapshot_stay_lookup",
    "mortality_risk_model",
]


@pytest.fixture
def as_if_on_a_cluster(spark, tmp_path, monkeypatch):
    overrides = {
        "spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse",
        CHECKPOINT_SETTING: f"{tmp_path}/shared",
    }
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *default: overrides.get(name) or original_get(name, *default),
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


@pytest.mark.parametrize("job", STORING_JOBS)
def test_job_output_defaults_to_shared_directory(
    spark, as_if_on_a_cluster, awkward_dir, tmp_path, job
):
    assert discover_jobs()[job](spark, awkward_dir).collect()
    assert list((tmp_path / "shared" / "wardlens-results").rglob("_SUCCESS"))
    assert not (tmp_path / "spark-warehouse").exists()
