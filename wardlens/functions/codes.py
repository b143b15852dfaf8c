"""Column expressions for parsing ICD-9 codes from raw text.

The standard profile uses the *truncated code*: the first five characters of the field. This drops
the second decimal digit and every code after the first. *Full codes* are all well-formed codes in
the field, without truncation. Both use the same format as the rules: dotted, except for V codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    replace,
    split,
    substring,
    trim,
    when,
)

CODE_WIDTH = 5
SEPARATORS = ", "

# Regex pattern for each code system. Order matters: the first match takes precedence.
CODE_PATTERNS = {
    "numeric": r"[0-9]{3}(\.[0-9]{1,2})?",
    "v_code": r"V[0-9]{2}\.?[0-9]{0,2}",
    "e_code": r"E[0-9]{3}(\.[0-9]{1,2})?",
    "newer": r"[A-Z][0-9]{2}(\.[0-9A-Z]{1,4})?",
}
_FULL_CODE_PATTERN = f"{CODE_PATTERNS['numeric']}|{CODE_PATTERNS['v_code']}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def cut(raw_code: Column) -> Column:
    """Return the first five characters, without padding."""
    return substring(raw_code, 1, CODE_WIDTH)


def strip_separators(text: Column) -> Column:
    """Strip leading and trailing commas and spaces."""
    return btrim(text, lit(SEPARATORS))


def truncate_code(raw_code: Column) -> Column:
    """Truncate the code before stripping separators, so ``' 428.0'`` becomes ``'428.'``."""
    return strip_separators(cut(raw_code))


def pieces(raw_code: Column) -> Column:
    """Split the field on commas, keeping empty tokens."""
    return split(raw_code, ",")


def detect_code_system(token: Column) -> Column:
    """Return the key of the first matching pattern in ``CODE_PATTERNS``, or ``'invalid'``."""
    systems = [
        when(is_full_match(token, pattern), system)
        for system, pattern in CODE_PATTERNS.items()
    ]
    return coalesce(*systems, lit("invalid"))


def is_full_code(token: Column) -> Column:
    """Check whether the token is a well-formed numeric or V code."""
    return is_full_match(token, _FULL_CODE_PATTERN)


def contains_full_code(raw_code: Column) -> Column:
    """Check whether any comma-separated token is a well-formed numeric or V code."""
    return raw_code.rlike(rf"(?:\A|,) *+(?:{_FULL_CODE_PATTERN}) *+(?:,|\z)")


def rule_spelling(token: Column) -> Column:
    """Normalize a well-formed code to the rule format by removing the dot from V codes."""
    return when(token.startswith("V"), replace(token, lit("."))).otherwise(token)


def normalize_billed_code(billed_code: Column) -> Column:
    """Normalize an undotted billing code to the rule format, or return null if it is invalid."""
    undotted = replace(trim(billed_code), lit("."))
    dotted = concat_ws(".", substring(undotted, 1, 3), substring(undotted, 4, 2))
    return when(is_full_match(undotted, "[0-9]{4,5}"), dotted).when(
        is_full_match(undotted, "[0-9]{3}|V[0-9]{2,4}"), undotted
    )


def code_category(raw_code: Column) -> Column:
    """Return the three-character category prefix, or null if it is invalid."""
    prefix = substring(raw_code, 1, 3)
    return when(is_full_match(prefix, "[0-9V][0-9]{2}"), prefix)


def is_primary(priority: Column) -> Column:
    """Check whether the priority is "primary", ignoring ASCII case and surrounding spaces. Never returns null."""
    return coalesce(is_full_match(trim(priority), "(?i)primary"), lit(False))
