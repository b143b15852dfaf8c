"""Test the standard comorbidity profile against hand-computed expected results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collate, lit, rand, spark_partition_id

from tests.support.compare import assert_same_rows, get_flagged_columns
from tests.support.reads import files_read
from tests.support.stays import known_stays
from tests.support.tables import make_diagnosis, make_unit_stay, write_tables
from wardlens import (
    Indicator,
    InputError,
    Rule,
    RuleSet,
    comorbidity_profile,
    full_codes,
    stay_codes,
    stay_flags,
)
from wardlens.plans import jobs, steps
from wardlens.plans.lookup import look_up_stays
from wardlens.rules import FLAGS, INDICATORS
from wardlens.sources.folder import read_inputs

# (unit stay ID, stay ID, person ID, raw ICD-9 code fields, indicators expected to be 1)
UNITS = [
    (
        1,
        10,
        "a",
        ["428.0", "428.0", "401.9"],
        {"congestive_heart_failure", "hypertension"},
    ),
    (2, 10, "a", [], {"congestive_heart_failure", "hypertension"}),
    (3, 11, "a", [], set()),
    (4, 12, "b", ["", None], set()),
    (5, 13, "c", ["250.13"], {"diabetes_uncomplicated"}),
    (6, 14, "d", ["250.13"], {"diabetes_complicated"}),
    (7, 14, "d", ["250.60"], {"diabetes_complicated"}),
    (8, 15, "e", ["162.9"], {"solid_tumor"}),
    (9, 16, "f", ["162.9", "197.0"], {"metastatic_cancer"}),
    (10, 17, "g", ["404.93", "531.41"], set()),
    (11, None, "h", ["428.0"], set()),
]


@pytest.fixture(scope="module")
def known_dir(tmp_path_factory):
    fields = [
        (unit_id, field) for unit_id, _, _, fields, _ in UNITS for field in fields
    ] + [(999, "428.0")]
    return write_tables(
        tmp_path_factory.mktemp("known"),
        patient=[make_unit_stay(*row[:3]) for row in reversed(UNITS)],
        diagnosis=[
            make_diagnosis(diagnosis_id, *field)
            for diagnosis_id, field in enumerate(fields)
        ],
    )


def test_one_row_per_patient_row_in_stay_order(spark, known_dir):
    rows = jobs.comorbidity_profile(spark, known_dir).collect()
    assert [
        (row[1], row[0], get_flagged_columns(row, INDICATORS.names)) for row in rows
    ] == [(u[1], u[2], u[4]) for u in UNITS]
    assert {value for row in rows for value in row[2:]} == {0, 1}
    assert_same_rows(spark.sql("SELECT * FROM comorbidity_profile"), rows)


def test_profile_is_sorted_across_partitions_with_skewed_ids(
    spark, awkward_dir, as_if_large
):
    profile_df = jobs.comorbidity_profile(spark, awkward_dir)
    rows = profile_df.select(
        "patienthealthsystemstayid", spark_partition_id()
    ).collect()
    stay_ids = [stay_id for stay_id, _ in rows]
    assert stay_ids == sorted(stay_ids, key=lambda stay_id: (stay_id is None, stay_id))
    assert len({partition for _, partition in rows}) > 1


def test_patient_rows_are_sorted_and_skewed_stay_spans_partitions(
    spark, awkward_dir, as_if_large
):
    rows = (
        steps.sort_by_stay(spark, awkward_dir)
        .select("patienthealthsystemstayid", spark_partition_id())
        .collect()
    )
    assert rows == sorted(rows, key=lambda row: (row[0] is None, row[0]))
    assert len({partition for stay_id, partition in rows if stay_id == 0}) > 1


def test_snapshot_is_sorted_and_point_lookup_reads_one_file(
    spark, as_if_large, awkward_dir, tmp_path
):
    def look_up(*stay_ids):
        requests_df = spark.createDataFrame(
            enumerate(stay_ids), "request int, patienthealthsystemstayid bigint"
        )
        return [
            row[1:]
            for row in sorted(
                look_up_stays(requests_df, str(tmp_path), "request").collect()
            )
        ]

    with pytest.raises(InputError, match="no snapshot"):
        look_up(1)
    jobs.comorbidity_profile(spark, awkward_dir, str(tmp_path))
    files = sorted(tmp_path.glob("part-*/*.parquet"))
    ids = [
        stay_id
        for file in files
        for stay_id in pq.read_table(file)["patienthealthsystemstayid"].to_pylist()
    ]
    assert len(files) > 4 and ids == sorted(
        ids, key=lambda stay_id: (stay_id is None, stay_id)
    )

    assert look_up(None) == [(None, 0, None)] and look_up(10**9) == [(10**9, 0, None)]
    stay = known_stays(awkward_dir)[ids[len(ids) * 2 // 3]]
    with files_read() as opened_files:
        assert (
            look_up(stay.stay_id, stay.stay_id)
            == [(stay.stay_id, stay.units, stay.indicators)] * 2
        )
    assert len(opened_files.keys() & set(files)) == 1


def test_full_codes_set_composite_indicators(spark, known_dir):
    profile_df = comorbidity_profile(*read_inputs(spark, known_dir), read=full_codes)
    [row] = profile_df.filter("uniquepid = 'g'").collect()
    assert get_flagged_columns(row, INDICATORS.names) == {
        "congestive_heart_failure",
        "hypertension",
        "renal_failure",
        "peptic_ulcer",
    }


def test_stay_flags_are_unsuppressed_and_only_for_coded_stays(spark, known_dir):
    flags = {
        row[0]: get_flagged_columns(row, FLAGS.names)
        for row in stay_flags(*read_inputs(spark, known_dir)).collect()
    }
    assert set(flags) == {10, 13, 14, 15, 16, 17, None}
    assert (flags[14], flags[17], flags[None]) == ({"dm", "dmcx"}, set(), {"chf"})


def test_profile_is_unaffected_by_duplicate_or_reordered_diagnoses(spark, awkward_dir):
    patient, diagnosis = read_inputs(spark, awkward_dir)
    shuffled_df = diagnosis.union(diagnosis).orderBy(rand(1)).repartition(5)
    assert_same_rows(
        comorbidity_profile(patient, shuffled_df),
        comorbidity_profile(patient, diagnosis).collect(),
    )


def test_profile_is_unaffected_by_column_case_id_types_or_collation(spark, as_if_large):
    schema = "patientUnitStayID int, PatientHealthSystemStayID string, UNIQUEPID int"
    patient = spark.createDataFrame([(1, "s", 7)], schema)
    diagnosis = spark.createDataFrame(
        [(1, "v422")] * 50 + [(1, "311")], "PATIENTUNITSTAYID bigint, ICD9Code string"
    )
    diagnosis = diagnosis.withColumn("ICD9Code", collate("ICD9Code", "UTF8_LCASE"))
    [row] = comorbidity_profile(patient, diagnosis).collect()
    assert (
        row.uniquepid,
        row.patienthealthsystemstayid,
        get_flagged_columns(row, INDICATORS.names),
    ) == (7, "s", {"depression"})
    assert stay_codes(patient, diagnosis).count() == 51


def test_missing_column_error_includes_column_name(spark, known_dir):
    patient, diagnosis = read_inputs(spark, known_dir)
    with pytest.raises(InputError, match="patient: column uniquepid is missing"):
        comorbidity_profile(patient.drop("uniquepid"), diagnosis)


def test_rejects_numeric_code_column(spark, known_dir):
    patient, diagnosis = read_inputs(spark, known_dir)
    with pytest.raises(
        InputError, match="diagnosis: column icd9code must be text, not double"
    ):
        comorbidity_profile(patient, diagnosis.withColumn("icd9code", lit(428.0)))


def test_profile_applies_custom_rule_set(spark, known_dir):
    rules = RuleSet(
        (Rule.of("neoplasm", "140..239.9"), Rule.of("spread", "196.0 197.0")),
        (Indicator("localised", ("neoplasm",), unless=("spread",)),),
    )
    profile_df = comorbidity_profile(*read_inputs(spark, known_dir), rules=rules)
    assert_same_rows(profile_df.filter("localised = 1"), [("e", 15, 1)])
