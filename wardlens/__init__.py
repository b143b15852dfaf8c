"""Comorbidity profiling of hospital records on Apache Spark."""

from wardlens.operators.classify import cut_codes, full_codes
from wardlens.plans.profile import (
    code_flags,
    comorbidity_profile,
    stay_codes,
    stay_flags,
    stay_indicators,
)
from wardlens.plans.stays import stay_table
from wardlens.rules import PATIENT_SAFETY, STANDARD, Indicator, Rule, RuleSet
from wardlens.sources.schemas import InputError

__all__ = [
    "PATIENT_SAFETY",
    "STANDARD",
    "Indicator",
    "InputError",
    "Rule",
    "RuleSet",
    "code_flags",
    "comorbidity_profile",
    "cut_codes",
    "full_codes",
    "stay_codes",
    "stay_flags",
    "stay_indicators",
    "stay_table",
]
