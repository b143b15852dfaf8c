"""DuckDB SQL for the built-in rules, and the CTEs shared by the jobs' reference queries.

Each package's ``sql.py`` defines the expected results of its jobs in plain SQL over the input tables.
The queries use joins without bitmasks or salting, so they are unlikely to share bugs with the Spark code.
"""

from __future__ import annotations

from collections.abc import Iterable

from wardlens.rules import FLAGS, INDICATORS, STANDARD, Indicator


def _values_clause(rows: Iterable[Iterable[str]]) -> str:
    return "VALUES " + ", ".join(
        "(" + ", ".join(f"'{value}'" for value in row) + ")" for row in rows
    )


def indicator_predicate(indicator: Indicator, flags_col: str = "flags") -> str:
    """Build a predicate that evaluates an indicator against a list of flag names. A null list yields false."""
    inclusion_clause = f"list_has_any({flags_col}, {list(indicator.any_of)})"
    exclusion_clause = (
        f" AND NOT list_has_any({flags_col}, {list(indicator.unless)})"
        if indicator.unless
        else ""
    )
    return f"coalesce({inclusion_clause}{exclusion_clause}, false)"


def indicator_columns(indicators: Iterable[Indicator] = STANDARD.indicators) -> str:
    """Build a select list with one 0/1 column per indicator, derived from the list column ``flags``."""
    return ", ".join(
        f"{indicator_predicate(indicator)}::INT AS {indicator.name}"
        for indicator in indicators
    )


def indicator_list(flags_col: str = "flags") -> str:
    """Build an expression for the sorted names of the indicators that match a list of flag names."""
    name_exprs = ", ".join(
        f"if({indicator_predicate(indicator, flags_col)}, '{indicator.name}', NULL)"
        for indicator in STANDARD.indicators
    )
    return f"list_sort(list_distinct([{name_exprs}]))"


def flag_list(flag_col: str = "flag") -> str:
    """Build an aggregate expression that collects the sorted, distinct, non-null values of a column."""
    return f"list_sort(list_distinct(list({flag_col})))"


STAY_ID = "stay_id AS patienthealthsystemstayid"
UNNEST_INDICATORS = f"unnest({list(INDICATORS.names)}) AS indicatorname"
INDICATOR_COLUMNS = indicator_columns()
FLAG_COLUMNS = ", ".join(
    f"if(list_contains(flags, '{flag}'), 1, NULL)::INT AS {flag}"
    for flag in FLAGS.names
)

_SPAN_VALUES = _values_clause(
    (rule.flag, rule.kind, rule.codes[0], *span)
    for rule in STANDARD.rules
    for span in rule.spans
)
_INDICATOR_FLAG_VALUES = _values_clause(
    (indicator.name, flag)
    for indicator in STANDARD.indicators
    for flag in indicator.any_of
)

COMMON_CTES = rf"""
WITH RECURSIVE
span(flag, kind, first_code, low, high) AS ({_SPAN_VALUES}),
feed(indicatorname, flag) AS ({_INDICATOR_FLAG_VALUES}),
indicator AS (SELECT DISTINCT indicatorname FROM feed),
unit AS (SELECT patientunitstayid, patienthealthsystemstayid AS stay_id FROM patient),
stay_key AS (SELECT DISTINCT stay_id FROM unit WHERE stay_id IS NOT NULL),
cut_code AS (SELECT *, trim(substr(icd9code, 1, 5), ', ') AS code FROM diagnosis WHERE icd9code <> ''),
piece AS (
    SELECT *, trim(unnest(string_split(icd9code, ',')), ' ') AS token,
        generate_subscripts(string_split(icd9code, ','), 1) AS token_number
    FROM diagnosis),
full_code AS (
    SELECT *, if(token LIKE 'V%', replace(token, '.', ''), token) AS code FROM piece
    WHERE regexp_full_match(token, '[0-9]{{3}}(\.[0-9]{{1,2}})?|V[0-9]{{2}}\.?[0-9]{{0,2}}')),
cut_hit AS (SELECT * FROM cut_code JOIN span ON code BETWEEN low AND high JOIN unit USING (patientunitstayid)),
full_hit AS (SELECT * FROM full_code JOIN span ON code BETWEEN low AND high JOIN unit USING (patientunitstayid)),
cut_flags AS (SELECT stay_id, {flag_list()} AS flags FROM stay_key LEFT JOIN cut_hit USING (stay_id) GROUP BY 1),
full_flags AS (SELECT stay_id, {flag_list()} AS flags FROM stay_key LEFT JOIN full_hit USING (stay_id) GROUP BY 1),
stay_full_code AS (
    SELECT DISTINCT stay_id, code FROM full_code JOIN unit USING (patientunitstayid) WHERE stay_id IS NOT NULL),
first_unit AS (
    SELECT *, patienthealthsystemstayid AS stay_id, count(*) OVER (PARTITION BY patienthealthsystemstayid) AS units
    FROM patient QUALIFY row_number() OVER (PARTITION BY patienthealthsystemstayid ORDER BY patientunitstayid) = 1),
stay AS (
    SELECT stay_id, uniquepid, hospitalid, gender, hospitaladmitsource, hospitaladmittime, hospitaldischargetime,
        CASE WHEN age = '> 89' THEN 90 WHEN regexp_full_match(age, '[0-9]{{1,3}}') THEN age::INT END AS age_years,
        CASE hospitaldischargestatus WHEN 'Expired' THEN 1 WHEN 'Alive' THEN 0 END AS died,
        if(hospitaldischargetime >= hospitaladmittime,
            date_diff('microsecond', hospitaladmittime, hospitaldischargetime) / 86400e6, NULL) AS stay_days,
        units, flags, {indicator_list()} AS indicators, len(indicators)::INT AS burden,
        age_years // 10 * 10 AS age_band
    FROM first_unit JOIN cut_flags USING (stay_id)),
stay_indicator AS (
    SELECT *, list_contains(indicators, indicatorname)::INT AS present
    FROM (SELECT *, {UNNEST_INDICATORS} FROM stay))
"""

CLAIMS_CTES = rf"""
final_claim AS (
    SELECT *, patienthealthsystemstayid AS stay_id FROM billing_claim
    QUALIFY row_number() OVER (PARTITION BY patienthealthsystemstayid ORDER BY claimid DESC) = 1),
billed_code AS (
    SELECT stay_id, CASE
        WHEN regexp_full_match(bare, '[0-9]{{3}}|V[0-9]{{2,4}}') THEN bare
        WHEN regexp_full_match(bare, '[0-9]{{4,5}}') THEN bare[:3] || '.' || bare[4:] END AS code
    FROM (SELECT stay_id, replace(trim(unnest(billedcodes), ' '), '.', '') AS bare FROM final_claim)),
claim_flags AS (
    SELECT stay_id, claimid, {flag_list()} AS flags
    FROM stay_key JOIN final_claim USING (stay_id)
    LEFT JOIN (SELECT * FROM billed_code JOIN span ON code BETWEEN low AND high) USING (stay_id)
    GROUP BY 1, 2)
"""
