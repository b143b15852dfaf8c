"""Rule sets that map diagnosis codes to flags and flags to indicators."""

from wardlens.rules.builtin import PATIENT_SAFETY, STANDARD
from wardlens.rules.model import Indicator, Rule, RuleSet

FLAGS = STANDARD.flag_mask
INDICATORS = STANDARD.indicator_mask

__all__ = [
    "FLAGS",
    "INDICATORS",
    "PATIENT_SAFETY",
    "STANDARD",
    "Indicator",
    "Rule",
    "RuleSet",
]
