"""Tests for time boundaries and tie-breaking, with hand-computed expected results."""

from tests.support.compare import assert_same_rows, get_flagged_columns
from tests.support.tables import at, make_diagnosis, make_unit_stay, write_tables
from wardlens.maintenance.jobs import profile_as_loaded_on
from wardlens.mining.jobs import identical_stay_groups, newer_code_rule_derivation
from wardlens.plans.jobs import (
    late_onset_indicators,
    profile_at_discharge,
    profile_with_lookback,
)
from wardlens.reports.jobs import hospital_census_burden
from wardlens.rules import INDICATORS
from wardlens.sources.tables import read_stored_table
from wardlens.studies.jobs import (
    care_episode_profile,
    index_score_validation,
    readmission_30_day,
)


def make_stay(
    stay_id, person_id, admit_time, discharge_time=None, status="Alive", hospital_id=1
) -> dict:
    times = {"hospitaladmittime": admit_time, "hospitaldischargetime": discharge_time}
    return make_unit_stay(
        stay_id,
        stay_id,
        person_id,
        hospitaldischargestatus=status,
        hospitalid=hospital_id,
        **times,
    )


def make_readmission_pairs(*admit_times) -> list[dict]:
    """Build two stays per person: stay 2n ends at ``BASE_TIME`` and stay 2n + 1 begins at ``admit_times[n]``."""
    index_stays = [
        make_stay(2 * i, str(i), at(-2), at()) for i in range(len(admit_times))
    ]
    return index_stays + [
        make_stay(2 * i + 1, str(i), admit_time)
        for i, admit_time in enumerate(admit_times)
    ]


def test_readmission_is_after_24_and_within_720_hours(spark, tmp_path):
    patient = make_readmission_pairs(
        at(hours=24),
        at(hours=24, microseconds=1),
        at(hours=720),
        at(hours=720, microseconds=1),
    )
    readmissions = readmission_30_day(spark, write_tables(tmp_path, patient=patient))
    expected = [(0, 0, None), (2, 1, 3), (4, 1, 5), (6, 0, None)]
    assert_same_rows(
        readmissions.select(
            "patienthealthsystemstayid", "readmitted", "readmission_stay"
        ),
        expected,
    )


def test_episode_merges_stays_up_to_24_hours_apart(spark, tmp_path):
    patient = make_readmission_pairs(at(hours=24), at(hours=24, microseconds=1), at(-1))
    episodes = care_episode_profile(spark, write_tables(tmp_path, patient=patient))
    assert_same_rows(
        episodes.select("episode_id", "stays"), [(0, 2), (2, 1), (3, 1), (4, 2)]
    )


def test_lookback_window_is_365_days(spark, tmp_path):
    patient = make_readmission_pairs(at(363), at(363, microseconds=1), at(-2))
    data_dir = write_tables(
        tmp_path,
        patient=patient,
        diagnosis=[make_diagnosis(n, n, "042") for n in (0, 2, 4)],
    )
    profile = profile_with_lookback(spark, data_dir).select(
        "patienthealthsystemstayid", "prior_stays", "aids"
    )
    assert_same_rows(
        profile, [(0, 0, 1), (1, 1, 1), (2, 0, 1), (3, 0, 0), (4, 0, 1), (5, 0, 0)]
    )


def test_late_onset_is_first_charted_over_48_hours_after_first_unit_admission(
    spark, tmp_path
):
    just_after_cutoff = at(hours=48, microseconds=1)
    entries = [
        ("042", at(hours=48)),
        ("042", at(9)),
        ("311", just_after_cutoff),
        ("428.0", at(9)),
        ("428.0", None),
    ]
    data_dir = write_tables(
        tmp_path,
        patient=[
            make_unit_stay(1, 1, unitadmittime=at(5)),
            make_unit_stay(2, 1, unitadmittime=at()),
        ],
        diagnosis=[
            make_diagnosis(i, 1, code, chartedtime=time)
            for i, (code, time) in enumerate(entries)
        ],
    )
    assert_same_rows(
        late_onset_indicators(spark, data_dir),
        [(1, "depression", at(hours=48), just_after_cutoff)],
    )


def test_discharge_profile_uses_latest_record_per_code(spark, tmp_path):
    entries = [
        ("042", at(2), False),
        ("042", at(1), True),
        ("311", at(1), False),
        ("311", at(1), True),
    ]
    entries += [
        ("428.0", at(1), True),
        ("428.0", None, False),
        ("250.13", at(1), True),
        ("250.60", at(1), None),
    ]
    diagnosis = [
        make_diagnosis(i, 1 + i % 2, code, chartedtime=time, activeupondischarge=active)
        for i, (code, time, active) in enumerate(entries)
    ]
    data_dir = write_tables(
        tmp_path,
        patient=[make_unit_stay(1, 1), make_unit_stay(2, 1)],
        diagnosis=diagnosis,
    )
    [row] = profile_at_discharge(spark, data_dir).collect()
    assert get_flagged_columns(row, INDICATORS.names) == {
        "depression",
        "congestive_heart_failure",
        "diabetes_uncomplicated",
    }


def test_as_of_profile_includes_loads_through_end_of_day(spark, tmp_path):
    entries = [
        (1, "250.13", at()),
        (1, "042", at(2, microseconds=-1)),
        (1, "250.60", at(2)),
        (2, "311", at(2)),
    ]
    diagnosis = [
        make_diagnosis(i, *entry[:2], loadedtime=entry[2])
        for i, entry in enumerate(entries)
    ]
    data_dir = write_tables(
        tmp_path,
        patient=[make_unit_stay(1, 1), make_unit_stay(2, 2)],
        diagnosis=diagnosis,
    )
    expected = [(1, 2, at(1).date(), ["aids", "diabetes_uncomplicated"])]
    assert_same_rows(profile_as_loaded_on(spark, data_dir, "2014-01-02"), expected)


def test_identical_stays_have_same_six_codes_in_any_order(spark, tmp_path):
    five_codes = "100, 101, 102, 103, 104"
    six_codes = ["100", "101", "102", "103", "104", "V422"]
    entries = [
        (1, five_codes),
        (1, "V42.2"),
        (2, f"V422, {five_codes}, 100"),
        (3, five_codes),
        (4, five_codes),
        (5, f"{five_codes}, V422, 105"),
    ]
    data_dir = write_tables(
        tmp_path,
        patient=[make_unit_stay(i, i) for i in range(1, 6)],
        diagnosis=[make_diagnosis(i, *entry) for i, entry in enumerate(entries)],
    )
    assert_same_rows(
        identical_stay_groups(spark, data_dir),
        [(1, 1, 2, six_codes), (2, 1, 2, six_codes)],
    )


def test_census_counts_stays_open_at_midnight(spark, tmp_path):
    intervals = [
        (at(), at(2)),
        (at(hours=1), at(hours=5)),
        (at(3), None),
        (at(hours=9), at(hours=8)),
        (None, at(1)),
    ]
    patient = [make_stay(i, "a", *interval) for i, interval in enumerate(intervals)]
    census = hospital_census_burden(
        spark,
        write_tables(
            tmp_path, patient=patient, diagnosis=[make_diagnosis(1, 0, "042")]
        ),
    )
    daily_counts = [(0, 2, 1, 1, 1, 1.0), (2, 0, 1, 0, 0, None), (3, 1, 0, 1, 0, 0.0)]
    assert_same_rows(
        census, [(1, at(day).date(), *counts) for day, *counts in daily_counts]
    )


def test_index_score_and_burden_are_compared_by_pairwise_concordance(spark, tmp_path):
    patient = [
        make_stay(i, "a", at(), status="Expired" if i < 2 else "Alive")
        for i in range(4)
    ]
    data_dir = write_tables(
        tmp_path,
        patient=patient,
        diagnosis=[make_diagnosis(0, 0, "042"), make_diagnosis(1, 2, "311")],
        indicator_setting=[
            {"indicatorname": "aids", "weight": 3},
            {"indicatorname": "depression", "weight": -1},
        ],
    )
    # The deaths have concordance 1 and 3/4 by score, and 3/4 and 1/4 by burden. The differences are 1/4 and
    # 1/2 for the deaths and 3/4 and 0 for the survivors, with variances 1/32 and 9/32.
    expected_metrics = (2, 2, 0.875, 0.5, (10 / 64) ** 0.5)
    assert_same_rows(
        index_score_validation(spark, data_dir),
        [(1, *expected_metrics), (None, *expected_metrics)],
    )


def test_newer_code_rule_requires_majority_of_unambiguous_diagnoses(spark, tmp_path):
    code_fields = [
        "042, B20",
        "B20,042, 042",
        "999, B20",
        "311, F32",
        "999, F32",
        "311, F32, F33",
        "311, 042, F32",
        "F32",
    ]
    diagnosis = [make_diagnosis(i, None, field) for i, field in enumerate(code_fields)]
    code_dictionary = [{"code": "311", "newcodes": ["F32", "B20"]}]
    data_dir = write_tables(
        tmp_path / "in",
        diagnosis=[*diagnosis, diagnosis[3]],
        code_dictionary=code_dictionary,
    )
    derived_rules = newer_code_rule_derivation(spark, data_dir, str(tmp_path))
    assert_same_rows(
        derived_rules,
        [("B20", "aids", 3, 2, True, False), ("F32", "depress", 2, 1, False, True)],
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path).select("flag", "kind", "lowcode"),
        [("aids", "exact", "B20")],
    )
