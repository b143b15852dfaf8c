"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tests.support.tables import session_settings
from wardlens import comorbidity_profile, stay_table
from wardlens.audit import jobs as audit
from wardlens.maintenance import jobs as maintenance
from wardlens.operators.rollup import roll_up
from wardlens.plans import jobs, steps
from wardlens.sources.folder import read_inputs
from wardlens.sources.workspace import checkpoint_with_stats
from wardlens.streaming.feeds import first_deliveries
from wardlens.studies.outcomes import compute_survival_curves

JIT_LIMIT_BYTES = 8000


@pytest.fixture(autouse=True)
def plans_as_for_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_profile_prunes_diagnosis_columns_and_aggregates_before_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(comorbidity_profile(*read_inputs(spark, sample_dir)), capsys)
    assert plan.count("diagnosis.parquet") == 1
    assert "ReadSchema: struct<patientunitstayid:bigint,icd9code:string>" in plan
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(icd9code,\)\)", plan)

    after_scan = plan[plan.index("diagnosis.parquet") :]
    assert after_scan.index("partial_bit_or") < after_scan.index(") Exchange")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 4
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_bucketing_by_unit_stay_halves_shuffle_count(spark, sample_dir, capsys):
    table_names = ("bucketed_patient", "bucketed_diagnosis")
    for name, df in zip(table_names, read_inputs(spark, sample_dir)):
        df.write.bucketBy(8, "patientunitstayid").saveAsTable(name)
    plan = get_query_plan(comorbidity_profile(*map(spark.table, table_names)), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_report_prunes_unused_stay_columns(spark, sample_dir, capsys):
    plan = get_query_plan(
        compute_survival_curves(stay_table(*read_inputs(spark, sample_dir))), capsys
    )
    assert not re.search("uniquepid|gender|hospitalid", plan)


def test_unit_with_many_distinct_codes_triggers_aqe_skew_join(spark, capsys):
    patient = spark.range(100).selectExpr(
        "id AS patientunitstayid", "id AS patienthealthsystemstayid"
    )
    codes_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS patientunitstayid", "string(id) AS code"
    )
    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with session_settings(spark, aqe_settings):
        stay_codes_df = roll_up(codes_df, patient, by=["code"])
        assert len(stay_codes_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(stay_codes_df, capsys)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(audit.unmatched_code_ranking(spark, sample_dir), capsys)
    assert re.search(r"row_number\(\), 20, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        jobs.profile_full_code,
        jobs.code_flags,
        jobs.stay_flags,
        jobs.profile_per_stay,
        steps.project_stages,
    ],
)
def test_codegen_methods_are_below_jit_size_limit(spark, sample_dir, job):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan()
    generated_code = getattr(
        spark._jvm.org.apache.spark.sql.execution.debug, "package"
    ).codegenString(plan)
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < JIT_LIMIT_BYTES


def test_size_estimates_remain_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(4):
        df = checkpoint_with_stats(df.join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 10_000
    )


@pytest.mark.parametrize(
    ("job", "column", "scans"),
    [
        (jobs.comorbidity_profile, "patienthealthsystemstayid", 1),
        (jobs.profile_full_code, "patienthealthsystemstayid", 2),
        (steps.join_diagnosis_stay, "patientunitstayid", 2),
    ],
)
def test_predicate_pushdown_through_sorts_and_salted_joins(
    spark, awkward_dir, as_if_large, capsys, job, column, scans
):
    plan = get_query_plan(job(spark, awkward_dir).filter(f"{column} = 7"), capsys)
    assert "_salt" in plan or job is jobs.comorbidity_profile
    assert len(re.findall(rf"PushedFilters: .*EqualTo\({column},7\)", plan)) == scans


@pytest.mark.parametrize(
    ("job", "diagnosis_scans", "patient_scans"),
    [
        (audit.input_validation_report, 2, 3),
        (audit.truncation_loss_report, 1, 1),
        (audit.rule_hit_counts, 1, 1),
        (maintenance.profile_snapshot_diff, 1, 1),
    ],
)
def test_table_scan_counts(
    spark, sample_dir, capsys, job, diagnosis_scans, patient_scans
):
    plan = get_query_plan(job(spark, sample_dir), capsys)
    assert (plan.count("diagnosis.parquet"), plan.count("patient.parquet")) == (
        diagnosis_scans,
        patient_scans,
    )


def test_as_of_profile_pushes_down_load_time_filter(spark, sample_dir, capsys):
    plan = get_query_plan(maintenance.profile_as_loaded_on(spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*LessThan\(loadedtime,2015-01-01", plan)


def test_batch_is_shuffled_once_to_deduplicate_and_exclude_stored_diagnoses(
    spark, capsys
):
    batch_df = spark.range(100).selectExpr(
        "id DIV 2 AS diagnosisid", "string(id DIV 2) AS icd9code"
    )
    new_rows_df = first_deliveries(batch_df, spark.range(48).toDF("diagnosisid"))
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_query_plan(new_rows_df, capsys), re.MULTILINE
            )
        )
        == 2
    )
    assert sorted(new_rows_df.collect()) == [(48, "48"), (49, "49")]
