"""Generate small edge-case tables that satisfy key constraints but violate all other assumptions.

All persons, codes and export lines are synthetic, and many are deliberately malformed.
Values are drawn from narrow ranges to produce many ties and boundary cases. Keys are skewed so
that a third of a table's rows share one hot key.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from wardlens.rules import INDICATORS

CODES = (
    "428.0 428.21 398.91 428 401.9 401.0 404.93 403.91 250.00 250.13 250.60 162.9 197.0 585.6 586 531.41 311 042 "
    "333.85 333.71 276.1 496 278.02 V422 V42.2 V42. V4511 486 038.9 518.81 584.9"
).split()
EDGE_CASE_CODE_FIELDS = [None, "", ", ", " ", "15", "4", "5"]
EDGE_CASE_CODE_FIELDS += [
    " 428.0",
    "428.0\n",
    "428.0\t",
    "４２８.０",
    "42😀8.0",
    "v422",
    "NULL",
]
AGES = [
    "> 89",
    "17",
    "18",
    "45",
    "45",
    "47",
    "090",
    "130",
    "1000",
    "",
    " 50",
    "50\n",
    "-1",
]
ICD10_CODES = ["I50.9", "E11.9", "C80", "E849.0", "N18.6", "Z99"]
DIAGNOSIS_STRINGS = [None, "", " ", "|", "heart|failure", "HEART|Failure"]
DIAGNOSIS_STRINGS += ['said "acute", later\\not', "one\r\ntwo\rthree\n", "é"]
EXPORT_FIELDS = [
    "",
    '""',
    "7",
    '"7"',
    "-3",
    "+4",
    " 5",
    "007",
    "1.0",
    "٣",
    "2147483648",
    "9223372036854775808",
    "x",
]
EXPORT_TEXTS = ["", '""', "428.0", '"428.0, I50.9"', '"say ""hi"""', '"a\nb"', " x "]
EXPORT_TEXTS += ['bad"quote', '"open', '"a"b', '""""']


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def nullable(value):
        return None if rng.random() < 0.08 else value

    def skewed_key(hot_key, other_key):
        return nullable(hot_key if rng.random() < 1 / 3 else other_key)

    def random_timestamp() -> datetime:
        """Return 02:30 in a DST gap, offset by whole days, with occasional hour or microsecond jitter."""
        days = choice(
            [-400, -365, -30, -1, 0, 0, 1, 2, 3, 7, 30, 31, 32, 300, 365, 366]
        )
        offset = timedelta(
            days, hours=choice([0, 0, 0, -1]), microseconds=choice([0, 0, 1, -1])
        )
        return datetime(2014, 3, 9, 2, 30) + offset

    def random_code_field():
        draw = rng.random()
        if draw < 0.15:
            return choice(EDGE_CASE_CODE_FIELDS)
        codes = rng.choices(
            CODES + ICD10_CODES + [""], k=1 if draw < 0.7 else rng.randint(2, 5)
        )
        return choice([",", ", ", " , "]).join(codes)

    def random_person_id() -> str:
        return choice(["", "P1", "p1 ", "é", "😀", "￮", *[f"p{i}" for i in range(40)]])

    def random_unit_id():
        return skewed_key(0, rng.randrange(-5, 310))

    def random_priority():
        return choice(
            [
                "Primary",
                "PRIMARY ",
                " primary",
                "primary\n",
                "PRİMARY",
                "Major",
                "Other",
                "Other",
                "",
                None,
            ]
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(rows, len(rows))

    def random_export_line():
        if rng.random() < 0.1:
            header = "diagnosisid,patientunitstayid,diagnosisoffset,icd9code,diagnosisstring,diagnosispriority"
            return choice(
                [
                    None,
                    "",
                    " ",
                    header,
                    header + "\n",
                    "1;2;3;4;5;6",
                    "1,2,3,4,5",
                    "1,2,3,4,5,6,7",
                    ",,,,,",
                ]
            )
        numeric_fields = [
            (
                choice(EXPORT_FIELDS)
                if rng.random() < 0.2
                else str(choice([7, rng.randrange(60)]))
            )
            for _ in range(3)
        ]
        return ",".join(
            numeric_fields
            + [choice(EXPORT_TEXTS) if rng.random() < 0.4 else "text" for _ in range(3)]
        )

    def random_billed_code(code: str):
        return choice(
            [code, code.replace(".", ""), f" {code} ", choice(EDGE_CASE_CODE_FIELDS)]
        )

    def random_drg_range():
        return nullable(
            {
                "lowdrg": nullable(rng.randrange(8)),
                "highdrg": nullable(rng.randrange(8)),
            }
        )

    dictionary_codes = sorted(
        {*rng.sample(CODES, 24), "CH1", "CH2", "SEC1", "SEC2", "SEC3", "V42"}
    )
    rule_sets = ["registry_v1", "registry_v2", "other"]
    flags = [f"flag {i}" for i in range(8)]
    bounds = CODES + ["", "1", "4", "42", "V", "W", "é"]
    return {
        "patient": [
            {
                "patientunitstayid": unit_id,
                "patienthealthsystemstayid": skewed_key(0, rng.randrange(-3, 400)),
                "uniquepid": skewed_key("p0", random_person_id()),
                "hospitalid": skewed_key(1, rng.randrange(7)),
                "gender": nullable(choice(["Male", "Male", "Female", ""])),
                "age": nullable(choice(AGES)),
                "hospitaladmitsource": nullable(choice(["Emergency", "Ward", ""])),
                "hospitaladmittime": nullable(admit_time := random_timestamp()),
                "hospitaldischargetime": nullable(
                    admit_time + timedelta(days=choice([-1, 0, 1, 1, 2, 2.5, 29]))
                ),
                "hospitaldischargestatus": nullable(
                    choice(["Alive", "Alive", "Alive", "Expired", "alive", ""])
                ),
                "unitadmittime": nullable(random_timestamp()),
            }
            for unit_id in rng.sample(range(300), 300)
        ],
        "diagnosis": with_duplicates(
            [
                {
                    "diagnosisid": diagnosis_id,
                    "patientunitstayid": random_unit_id() if diagnosis_id else 1,
                    "icd9code": random_code_field() if diagnosis_id else "428.0",
                    "diagnosisstring": choice(DIAGNOSIS_STRINGS),
                    "diagnosispriority": random_priority(),
                    "activeupondischarge": choice([True, False, None]),
                    "diagnosisoffset": nullable(rng.randrange(-5, 5)),
                    "chartedtime": nullable(random_timestamp()),
                    "loadedtime": random_timestamp(),
                }
                for diagnosis_id in range(2000)
            ]
        ),
        "diagnosis_change": with_duplicates(
            [
                {
                    "changeid": change_id,
                    "diagnosisid": choice(
                        [5, rng.randrange(2100), rng.randrange(1900, 2100)]
                    ),
                    "changetype": choice(["I", "U", "D", "D", "d", ""]),
                    "patientunitstayid": random_unit_id(),
                    "icd9code": random_code_field(),
                    "diagnosispriority": random_priority(),
                    "changedtime": random_timestamp(),
                    "loadedtime": random_timestamp(),
                }
                for change_id in range(-10, 500)
            ]
        ),
        "diagnosis_export": [
            {"lineid": line_id, "sourcefile": "a.csv", "rawline": random_export_line()}
            for line_id in range(400)
        ],
        "billing_claim": [
            {
                "claimid": claim_id,
                "patienthealthsystemstayid": skewed_key(0, rng.randrange(420)),
                "drg": nullable(rng.randrange(8)),
                "billedcodes": nullable(
                    [
                        random_billed_code(code)
                        for code in rng.sample(CODES, claim_id % 5)
                    ]
                ),
                "totalcharges": nullable(Decimal(rng.randrange(-1000, 10**7)) / 100),
            }
            for claim_id in range(700)
        ],
        "person_link": [
            {
                "linkid": link_id,
                "uniquepid": skewed_key("p0", random_person_id()),
                "otherpid": nullable(choice([random_person_id(), "0 absent"])),
            }
            for link_id in range(30)
        ],
        "hospital": [
            {
                "hospitalid": hospital_id,
                "teachingstatus": [False, True, None][hospital_id % 3],
                "hospitalregion": region,
            }
            for hospital_id, region in enumerate(["North", "North", "", None, "South"])
        ],
        "code_dictionary": [
            {
                "code": code,
                "parentcode": nullable(choice([*dictionary_codes, "unlisted"])),
                "validfrom": choice([None, date(2014, 3, 9), date(2014, 3, 11)]),
                "validto": choice([None, date(2014, 3, 10)]),
                "newcodes": nullable(
                    rng.choices([*ICD10_CODES[:-1], "", None, "15"], k=rng.randrange(3))
                ),
            }
            for code in dictionary_codes
        ],
        "code_rule": [
            {
                "ruleid": rule_id,
                "ruleset": choice([*rule_sets, "unused"]),
                "flag": choice(flags[:-1]),
                "kind": choice(["exact", "exact", "range", "list", "Exact"]),
                "lowcode": nullable(choice(bounds)),
                "highcode": nullable(choice(bounds)),
                "codelist": nullable(
                    rng.choices([*bounds, None, None], k=rng.randrange(4))
                ),
            }
            for rule_id in range(120)
        ],
        "indicator_rule": [
            {
                "entryid": entry_id,
                "ruleset": choice([*rule_sets, "no rules"]),
                "indicatorname": choice(["a", "B", "c d", "é", "😀", "￮", ""]),
                "flag": choice(flags),
                "effect": choice(["set", "set", "set", "suppress", "Set"]),
            }
            for entry_id in range(70)
        ],
        "indicator_setting": [
            {
                "indicatorname": name,
                "weight": nullable(choice([-3, 0, 2, 7, 2**31 - 1])),
                "chronic": nullable(rng.random() < 0.8),
                "drgscreen": nullable(
                    [random_drg_range() for _ in range(rng.randrange(4))]
                ),
            }
            for name in [*INDICATORS.names[:-1], "unheard_of"]
        ],
    }
