"""The built-in rule sets."""

from __future__ import annotations

from wardlens.rules.model import Indicator, Rule, RuleSet


def _expand_code_family(categories: str, suffixes: str) -> str:
    """Return comma-separated ICD-9 codes for every combination of category and two-digit suffix."""
    return ", ".join(
        f"{category}.{suffix}"
        for category in categories.split()
        for suffix in suffixes.split()
    )


def _expand_hypertensive_codes(category: str, fifth_digit: int) -> str:
    """Return the malignant (.0), benign (.1) and unspecified (.9) codes for a hypertensive disease."""
    return _expand_code_family(
        category, " ".join(f"{fourth_digit}{fifth_digit}" for fourth_digit in (0, 1, 9))
    )


# Published ICD-9-CM codes for each comorbidity flag, as comma-separated rules. A rule is a single
# code, an inclusive range a..b, or a space-separated list. V codes are written without the dot.
_FLAG_CODES = {
    "chf": "398.91, 428.0..428.9",
    "arythm": "426.10, 426.11, 426.13, 426.2..426.53, 426.6..426.89, 427.0, 427.2, 427.31, 427.60, "
    "427.9, 785.0, V450..V4509, V533..V5339",
    "valve": "093.20..093.24, 394.0..397.1, 397.9, 424.0..424.99, 746.3..746.6, V422, V433",
    "pulmcirc": "415.11..415.19, 416.0..416.9, 417.9",
    "perivasc": "440.0..440.9, 441.00..441.9, 442.0..442.9, 443.1..443.9, 444.21..444.22, 447.1, 449, "
    "557.1, 557.9, V434",
    "htn": "401.1, 401.9, 642.00..642.04",
    "htncx": "401.0, 437.2",
    "htnpreg": "642.20..642.24",
    "htnwochf": f"{_expand_hypertensive_codes('402', 0)}, {_expand_hypertensive_codes('405', 9)}",
    "htnwchf": _expand_hypertensive_codes("402", 1),
    "hrenworf": f"{_expand_hypertensive_codes('403', 0)}, {_expand_hypertensive_codes('405', 1)}, 642.10..642.14",
    "hrenwrf": _expand_hypertensive_codes("403", 1),
    "hhrwohrf": _expand_hypertensive_codes("404", 0),
    "hhrwchf": _expand_hypertensive_codes("404", 1),
    "hhrwrf": _expand_hypertensive_codes("404", 2),
    "hhrwhrf": _expand_hypertensive_codes("404", 3),
    "ohtnpreg": "642.70..642.74, 642.90..642.94",
    "para": "342.0..344.9, 438.20..438.53, 780.72",
    "neuro": "330.0..331.9, 332.0, 333.4, 333.5, 333.7, 333.71 333.72 333.79 333.85 333.94, "
    "334.0..335.9, 338.0, 340, 341.1..341.9, 345.00..345.11, 345.2..345.3, 345.40..345.91, "
    "347.00..347.01, 347.10..347.11, 348.3, 649.40..649.44, 768.7, 768.70..768.73, 780.3, 780.31, "
    "780.32, 780.33, 780.39, 780.97, 784.3",
    "chrnlung": "490..492.8, 493.00..493.92, 494..494.1, 495.0..505, 506.4",
    "dm": "250.00..250.33, 648.00..648.04, 249.00..249.31",
    "dmcx": "250.40..250.93, 775.1, 249.40..249.91",
    "hypothy": "243..244.2, 244.8, 244.9",
    "renlfail": "585, 585.3, 585.4, 585.5, 585.6, 585.9, 586, V420, V451, V560..V5632, V568, V4511..V4512",
    "liver": "070.22, 070.23, 070.32, 070.33, 070.44, 070.54, 456.0, 456.1, 456.20, 456.21, 571.0, "
    "571.2, 571.3, 571.40..571.49, 571.5, 571.6, 571.8, 571.9, 572.3, 572.8, 573.5, V427",
    "ulcer": _expand_code_family("531 532 533 534", "41 51 61 70 71 91"),
    "aids": "042..044.9",
    "lymph": "200.00..202.38, 202.50..203.01, 238.6, 273.3, 203.02..203.82",
    "mets": "196.0..199.1, 209.70..209.75, 209.79, 789.51",
    "tumor": "140.0..172.9, 174.0..175.9, 179..195.8, 209.00..209.24, 209.25..209.3, 209.30..209.36, "
    "258.01..258.03",
    "arth": "701.0, 710.0..710.9, 714.0..714.9, 720.0..720.9, 725",
    "coag": "286.0..286.9, 287.1, 287.3..287.5, 649.30..649.34, 289.84",
    "obese": "278.0, 278.00, 278.01, 278.03, 649.10..649.14, V8530..V8539, V854, V8541..V8545, V8554, 793.91",
    "wghtloss": "260..263.9, 783.21..783.22",
    "lytes": "276.0..276.9",
    "bldloss": "280.0, 648.20..648.24",
    "anemdef": "280.1..281.9, 285.21..285.29, 285.9",
    "alcohol": "291.0..291.3, 291.5, 291.8, 291.81, 291.82, 291.89, 291.9, 303.00..303.93, 305.00..305.03",
    "drug": "292.0, 292.82..292.89, 292.9, 304.00..304.93, 305.20..305.93, 648.30..648.34",
    "psych": "295.00..298.9, 299.10, 299.11",
    "depress": "300.4, 301.12, 309.0, 309.1, 311",
}

_COMPLICATED_HYPERTENSION = tuple(
    "htncx htnpreg htnwochf htnwchf hrenworf hrenwrf hhrwohrf hhrwchf hhrwrf hhrwhrf ohtnpreg".split()
)

# The 30 comorbidity indicators and their flags, in profile column order.
STANDARD = RuleSet(
    rules=tuple(
        Rule.of(flag, text)
        for flag, codes in _FLAG_CODES.items()
        for text in codes.split(",")
    ),
    indicators=(
        Indicator("congestive_heart_failure", ("chf", "htnwchf", "hhrwchf", "hhrwhrf")),
        Indicator("cardiac_arrhythmias", ("arythm",)),
        Indicator("valvular_disease", ("valve",)),
        Indicator("pulmonary_circulation", ("pulmcirc",)),
        Indicator("peripheral_vascular", ("perivasc",)),
        Indicator("hypertension", ("htn", *_COMPLICATED_HYPERTENSION)),
        Indicator("paralysis", ("para",)),
        Indicator("other_neurological", ("neuro",)),
        Indicator("chronic_pulmonary", ("chrnlung",)),
        Indicator("diabetes_uncomplicated", ("dm",), unless=("dmcx",)),
        Indicator("diabetes_complicated", ("dmcx",)),
        Indicator("hypothyroidism", ("hypothy",)),
        Indicator("renal_failure", ("renlfail", "hrenwrf", "hhrwrf", "hhrwhrf")),
        Indicator("liver_disease", ("liver",)),
        Indicator("peptic_ulcer", ("ulcer",)),
        Indicator("aids", ("aids",)),
        Indicator("lymphoma", ("lymph",)),
        Indicator("metastatic_cancer", ("mets",)),
        Indicator("solid_tumor", ("tumor",), unless=("mets",)),
        Indicator("rheumatoid_arthritis", ("arth",)),
        Indicator("coagulopathy", ("coag",)),
        Indicator("obesity", ("obese",)),
        Indicator("weight_loss", ("wghtloss",)),
        Indicator("fluid_electrolyte", ("lytes",)),
        Indicator("blood_loss_anemia", ("bldloss",)),
        Indicator("deficiency_anemias", ("anemdef",)),
        Indicator("alcohol_abuse", ("alcohol",)),
        Indicator("drug_abuse", ("drug",)),
        Indicator("psychoses", ("psych",)),
        Indicator("depression", ("depress",)),
    ),
)

# Patient-safety reporting splits hypertension by severity and excludes two conditions that
# are often complications of the stay itself.
_PATIENT_SAFETY_OVERRIDES = {
    "cardiac_arrhythmias": (),
    "hypertension": (
        Indicator(
            "hypertension_uncomplicated", ("htn",), unless=_COMPLICATED_HYPERTENSION
        ),
        Indicator("hypertension_complicated", _COMPLICATED_HYPERTENSION),
    ),
    "fluid_electrolyte": (),
}

PATIENT_SAFETY = RuleSet(
    rules=STANDARD.rules,
    indicators=tuple(
        effective_indicator
        for indicator in STANDARD.indicators
        for effective_indicator in _PATIENT_SAFETY_OVERRIDES.get(
            indicator.name, (indicator,)
        )
    ),
)
