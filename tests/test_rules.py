"""Test the built-in rules against manually derived expected values."""

from collections import Counter

import pytest

from wardlens import (
    PATIENT_SAFETY,
    STANDARD,
    Indicator,
    Rule,
    RuleSet,
    cut_codes,
    full_codes,
)
from wardlens.operators.classify import with_flag_mask
from wardlens.rules import FLAGS, INDICATORS

# Each case is (raw field, truncated code, flag of the truncated code, flag of the full codes).
# The fields are synthetic, and some are deliberately malformed.
CODE_FIELD_CASES = [
    ("428.0, I50.9", "428.0", "chf", "chf"),
    ("428.21", "428.2", "chf", "chf"),
    ("398.91", "398.9", "", "chf"),
    ("428", "428", "", ""),
    ("427.0", "427.0", "arythm", "arythm"),
    ("427.31, I48.0", "427.3", "", "arythm"),
    ("424.0", "424.0", "valve", "valve"),
    ("V422", "V422", "valve", "valve"),
    ("V42.2", "V42.2", "", "valve"),
    ("416.9", "416.9", "pulmcirc", "pulmcirc"),
    ("449, I76", "449", "perivasc", "perivasc"),
    ("401.9, I10", "401.9", "htn", "htn"),
    ("401.0", "401.0", "htncx", "htncx"),
    ("642.21", "642.2", "", "htnpreg"),
    ("402.90", "402.9", "", "htnwochf"),
    ("402.91", "402.9", "", "htnwchf"),
    ("403.90", "403.9", "", "hrenworf"),
    ("403.91", "403.9", "", "hrenwrf"),
    ("404.90", "404.9", "", "hhrwohrf"),
    ("404.91", "404.9", "", "hhrwchf"),
    ("404.92", "404.9", "", "hhrwrf"),
    ("404.93", "404.9", "", "hhrwhrf"),
    ("642.71", "642.7", "", "ohtnpreg"),
    ("344.1", "344.1", "para", "para"),
    ("340, G35", "340", "neuro", "neuro"),
    ("333.71", "333.7", "neuro", "neuro"),
    ("333.85", "333.8", "", "neuro"),
    ("348.31", "348.3", "neuro", ""),
    ("496, J44.9", "496", "chrnlung", "chrnlung"),
    ("250.00", "250.0", "", "dm"),
    ("250.13", "250.1", "dm", "dm"),
    ("250.40", "250.4", "", "dmcx"),
    ("250.60", "250.6", "dmcx", "dmcx"),
    ("244.9", "244.9", "hypothy", "hypothy"),
    ("585.6, N18.6", "585.6", "renlfail", "renlfail"),
    ("571.5", "571.5", "liver", "liver"),
    ("531.41", "531.4", "", "ulcer"),
    ("042, B20", "042", "aids", "aids"),
    ("201.90", "201.9", "lymph", "lymph"),
    ("197.0", "197.0", "mets", "mets"),
    ("162.9", "162.9", "tumor", "tumor"),
    ("714.0", "714.0", "arth", "arth"),
    ("287.5", "287.5", "coag", "coag"),
    ("278.01", "278.0", "obese", "obese"),
    ("278.02", "278.0", "obese", ""),
    ("263.9", "263.9", "wghtloss", "wghtloss"),
    ("276.1", "276.1", "lytes", "lytes"),
    ("280.0", "280.0", "bldloss", "bldloss"),
    ("285.9", "285.9", "anemdef", "anemdef"),
    ("291.81", "291.8", "alcohol", "alcohol"),
    ("304.10", "304.1", "drug", "drug"),
    ("296.20", "296.2", "psych", "psych"),
    ("311, F32.9", "311", "depress", "depress"),
    ("311,F32.9", "311,F", "", "depress"),
    ("038.9, 428.0", "038.9", "", "chf"),
    (" 428.0", "428.", "", "chf"),
    ("15", "15", "tumor", ""),
    ("486, J18.9", "486", "", ""),
    (", ", "", "", ""),
    ("428.0\n", "428.0", "chf", ""),
    ("311\t", "311\t", "", ""),
    ("v422", "v422", "", ""),
    ("😀428.0", "😀428.", "", ""),
    ("", None, "", ""),
    (None, None, "", ""),
]


@pytest.fixture(scope="module")
def known_diagnoses(spark):
    rows = [(case_id, case[0]) for case_id, case in enumerate(CODE_FIELD_CASES)]
    return spark.createDataFrame(rows, "diagnosisid bigint, icd9code string")


def flags_by_diagnosis(codes_df) -> list[str]:
    rows = with_flag_mask(codes_df).select("diagnosisid", FLAGS.members()).collect()
    return [
        " ".join(f for row_id, flags in rows if row_id == case_id for f in flags)
        for case_id in range(len(CODE_FIELD_CASES))
    ]


def test_fields_are_truncated_before_trimming(known_diagnoses):
    codes = dict(cut_codes(known_diagnoses, "diagnosisid").collect())
    assert [codes.get(case_id) for case_id in range(len(CODE_FIELD_CASES))] == [
        case[1] for case in CODE_FIELD_CASES
    ]


def test_truncated_codes_set_expected_flags(known_diagnoses):
    assert flags_by_diagnosis(cut_codes(known_diagnoses, "diagnosisid")) == [
        case[2] for case in CODE_FIELD_CASES
    ]


def test_full_codes_set_expected_flags(known_diagnoses):
    assert flags_by_diagnosis(full_codes(known_diagnoses, "diagnosisid")) == [
        case[3] for case in CODE_FIELD_CASES
    ]
    assert {case[3] for case in CODE_FIELD_CASES} >= set(FLAGS.names)


def test_standard_rule_set_size():
    assert Counter(rule.kind for rule in STANDARD.rules) == {
        "exact": 160,
        "range": 82,
        "list": 1,
    }
    assert (
        len(FLAGS.names),
        len(INDICATORS.names),
        len(PATIENT_SAFETY.indicators),
    ) == (41, 30, 29)


def test_113_rules_cannot_match_truncated_codes():
    unreachable = [
        r
        for r in STANDARD.rules
        if all(len(low) > 5 and low[:5] == high[:5] for low, high in r.spans)
    ]
    assert len(unreachable) == 113


def test_boundary_values_of_every_rule(spark):
    def get_boundary_values(code):
        last_ord = ord(code[-1])
        return [
            code,
            code[:-1],
            code + "\0",
            code + "0",
            code[:-1] + chr(last_ord - 1),
            code[:-1] + chr(last_ord + 1),
        ]

    codes = {
        value
        for rule in STANDARD.rules
        for code in rule.codes
        for value in get_boundary_values(code)
    } | {"", "~", "é", "😀"}
    classified_df = with_flag_mask(
        spark.createDataFrame([(code,) for code in codes], "code string")
    )
    assert dict(classified_df.select("code", FLAGS.members()).collect()) == {
        code: sorted(
            {
                rule.flag
                for rule in STANDARD.rules
                for low, high in rule.spans
                if low <= code <= high
            }
        )
        for code in codes
    }


@pytest.mark.parametrize(
    "build",
    [
        lambda: Rule.of("a", "5..4"),
        lambda: Rule.of("a", "..4"),
        lambda: Rule.of("a", ""),
        lambda: Rule("a", "prefix", ("4",)),
        lambda: RuleSet((Rule.of("a", "4"),), (Indicator("x", ("b",)),)),
        lambda: RuleSet(
            (Rule.of("a", "4"),), (Indicator("x", ("a",)), Indicator("x", ("a",)))
        ),
        lambda: RuleSet((Rule.of("a", "4"),), (Indicator("x`; --", ("a",)),)),
        lambda: RuleSet(
            tuple(Rule.of(f"f{n}", "4") for n in range(64)), (Indicator("x", ("f0",)),)
        ),
    ],
)
def test_rejects_invalid_rule_sets(build):
    with pytest.raises(ValueError):
        build()
