"""Test which records the import and audit jobs quarantine, and the reasons they report."""

from collections import Counter

from tests.support.compare import assert_same_rows
from tests.support.tables import make_diagnosis, make_unit_stay, write_tables
from wardlens.audit.jobs import diagnosis_attrition, profile_custom_rules
from wardlens.sources.jobs import diagnosis_export_import
from wardlens.sources.tables import read_stored_table


def test_export_lines_are_loaded_or_quarantined_idempotently(spark, tmp_path):
    # Synthetic CSV lines, most of them deliberately corrupted.
    lines = [
        (
            "diagnosisid,patientunitstayid,diagnosisoffset,icd9code,diagnosisstring,diagnosispriority",
            "header",
        ),
        ('1,"2",-3," 042, B20","' + 'a""' * 50_000 + '",', "loaded"),
        ("01,,,,,", "repeat"),
        ("", "blank"),
        ('2,2,3,428.0,5" wound,Other', "malformed"),
        ("2,2,2147483648,428.0,a,Other", "bad_number"),
        ('2,,,"",,', "loaded"),
    ]
    export_rows = [
        {"lineid": line_id, "sourcefile": "a.csv", "rawline": line}
        for line_id, (line, _) in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path / "in", diagnosis_export=export_rows)
    for _ in range(2):
        result_df = diagnosis_export_import(spark, data_dir, str(tmp_path))

    assert_same_rows(
        result_df.select("lineid", "status"),
        [(line_id, line[1]) for line_id, line in enumerate(lines)],
    )
    expected_loaded = [
        (1, 1, 2, -3, " 042, B20", 'a"' * 50_000, None),
        (6, 2, None, None, None, None, None),
    ]
    assert_same_rows(read_stored_table(spark, tmp_path / "loaded"), expected_loaded)
    assert_same_rows(
        read_stored_table(spark, tmp_path / "quarantine"),
        [(line_id, "a.csv", *lines[line_id]) for line_id in (4, 5)],
    )


def test_attrition_counts_match_quarantined_rows(
    spark, awkward_dir, as_if_large, tmp_path
):
    counts = {
        row[:2]: row.diagnosis_rows
        for row in diagnosis_attrition(spark, awkward_dir, tmp_path).collect()
    }
    quarantined = Counter(
        (row.hospitalid, row.outcome)
        for row in read_stored_table(spark, tmp_path).collect()
    )
    assert quarantined == {
        key: n
        for key, n in counts.items()
        if key[1] in ("unknown_unit", "empty_code", "null_stay")
    }


def test_reports_invalid_custom_rules_and_applies_valid_ones(spark, tmp_path, caplog):
    def make_rule(rule_id, flag, kind, **code_fields):
        return {
            "ruleid": rule_id,
            "ruleset": "local",
            "flag": flag,
            "kind": kind,
            **code_fields,
        }

    flags = [f"flag{i:03d}" for i in range(100)]
    rules = [
        make_rule(rule_id, flag, "range", lowcode="3", highcode="5")
        for rule_id, flag in enumerate(flags)
    ] + [
        make_rule(101, "broken", "range", lowcode="5", highcode="3"),
        make_rule(102, "broken", "range", lowcode="3"),
        make_rule(103, "broken", "list", codelist=[None]),
        make_rule(104, "broken", "exact"),
        make_rule(105, "broken", "prefix", lowcode="428.0"),
    ]
    indicator_rules = [
        {"ruleset": "local", "indicatorname": flag, "flag": flag, "effect": "set"}
        for flag in [*flags, "broken"]
    ]
    data_dir = write_tables(
        tmp_path,
        patient=[make_unit_stay(1, 1)],
        diagnosis=[make_diagnosis(1, 1, "428.0")],
        code_rule=rules,
        indicator_rule=indicator_rules,
    )

    assert_same_rows(
        profile_custom_rules(spark, data_dir, str(tmp_path / "out")),
        [("local", 1, flags, 100)],
    )
    assert dict(
        read_stored_table(spark, tmp_path / "out").select("ruleid", "problem").collect()
    ) == {
        101: "inverted_range",
        102: "missing_bound",
        103: "empty_list",
        104: "missing_code",
        105: "unknown_kind",
        None: "flag_without_rule",
    }
    assert "6 rules or flags can never match" in caplog.text
