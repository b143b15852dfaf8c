"""DuckDB SQL equivalents of the profile jobs and their steps."""

from wardlens.plans.steps import COMPOSITE, SINGLE_FLAG, SUPPRESSIBLE
from wardlens.rules import INDICATORS, PATIENT_SAFETY
from wardlens.rules.sql import (
    CLAIMS_CTES,
    COMMON_CTES,
    FLAG_COLUMNS,
    INDICATOR_COLUMNS,
    STAY_ID,
    flag_list,
    indicator_columns,
    indicator_list,
)

_CODE_LOOKUP = f"""
code_lookup AS (
    SELECT code, {flag_list()} AS flags
    FROM (SELECT DISTINCT code FROM cut_code) LEFT JOIN span ON code BETWEEN low AND high GROUP BY 1)
"""

COMORBIDITY_PROFILE = f"""{COMMON_CTES}
SELECT uniquepid, patienthealthsystemstayid, {INDICATOR_COLUMNS}
FROM patient LEFT JOIN cut_flags ON stay_id = patienthealthsystemstayid
ORDER BY patienthealthsystemstayid NULLS LAST
"""

SNAPSHOT_STAY_LOOKUP = f"""{COMMON_CTES}
SELECT claimid, patienthealthsystemstayid, coalesce(units, 0) AS snapshot_rows, indicators
FROM billing_claim LEFT JOIN stay ON stay_id = patienthealthsystemstayid
"""

STAY_INDICATORS = f"{COMMON_CTES} SELECT {STAY_ID}, {INDICATOR_COLUMNS} FROM cut_flags"

STAY_CODES = f"{COMMON_CTES} SELECT {STAY_ID}, code AS icd9code FROM cut_code JOIN unit USING (patientunitstayid)"

CODE_FLAGS = f"""{COMMON_CTES}, {_CODE_LOOKUP}
SELECT {STAY_ID}, code AS icd9code, {FLAG_COLUMNS}
FROM cut_code JOIN unit USING (patientunitstayid) JOIN code_lookup USING (code)
"""

STAY_FLAGS = f"""{COMMON_CTES}
SELECT {STAY_ID}, {FLAG_COLUMNS} FROM (
    SELECT stay_id, {flag_list()} AS flags
    FROM cut_code JOIN unit USING (patientunitstayid) LEFT JOIN span ON code BETWEEN low AND high GROUP BY 1)
"""

FULL_CODE_FLAGS = f"""{COMMON_CTES}
SELECT code, diagnoses, {flag_list()} AS flags, coalesce(bool_or(kind = 'exact'), false) AS by_exact,
    coalesce(bool_or(kind = 'range'), false) AS by_range, coalesce(bool_or(kind = 'list'), false) AS by_list
FROM (SELECT code, count(DISTINCT diagnosisid) AS diagnoses FROM full_code GROUP BY 1)
LEFT JOIN span ON code BETWEEN low AND high GROUP BY 1, 2
"""

DIAGNOSIS_CODE_TOKENS = rf"""{COMMON_CTES}
SELECT DISTINCT diagnosisid, token_number::INT AS token_number, token, CASE
        WHEN regexp_full_match(token, '[0-9]{{3}}(\.[0-9]{{1,2}})?') THEN 'numeric'
        WHEN regexp_full_match(token, 'V[0-9]{{2}}\.?[0-9]{{0,2}}') THEN 'v_code'
        WHEN regexp_full_match(token, 'E[0-9]{{3}}(\.[0-9]{{1,2}})?') THEN 'e_code'
        WHEN regexp_full_match(token, '[A-Z][0-9]{{2}}(\.[0-9A-Z]{{1,4}})?') THEN 'newer'
        ELSE 'invalid' END AS kind,
    CASE kind WHEN 'numeric' THEN token WHEN 'v_code' THEN replace(token, '.', '') END AS code
FROM piece WHERE token <> ''
"""

PROFILE_FULL_CODE = f"""{COMMON_CTES}
SELECT uniquepid, patienthealthsystemstayid, {INDICATOR_COLUMNS}
FROM patient LEFT JOIN full_flags ON stay_id = patienthealthsystemstayid
"""

PROFILE_PER_STAY = f"""{COMMON_CTES}
SELECT {STAY_ID}, * EXCLUDE (stay_id, flags, indicators, age_band), {INDICATOR_COLUMNS} FROM stay
"""

PROFILE_PER_UNIT_STAY = f"""{COMMON_CTES}
SELECT patientunitstayid, patienthealthsystemstayid, {INDICATOR_COLUMNS} FROM patient
LEFT JOIN (SELECT patientunitstayid, list(flag) AS flags FROM cut_hit GROUP BY 1) USING (patientunitstayid)
"""

PROFILE_PER_PERSON = f"""{COMMON_CTES}
SELECT uniquepid, stays, {INDICATOR_COLUMNS} FROM (
    SELECT uniquepid, count(DISTINCT patienthealthsystemstayid) AS stays, {flag_list()} AS flags
    FROM patient LEFT JOIN cut_hit USING (patientunitstayid) WHERE uniquepid IS NOT NULL GROUP BY 1)
"""

PROFILE_WITHOUT_PRIMARY = f"""{COMMON_CTES},
primary_code AS (
    SELECT stay_id, code FROM cut_hit WHERE translate(trim(diagnosispriority, ' '), 'PRIMAY', 'primay') = 'primary')
SELECT {STAY_ID}, {INDICATOR_COLUMNS} FROM stay_key LEFT JOIN (
    SELECT stay_id, list(flag) AS flags FROM cut_hit ANTI JOIN primary_code USING (stay_id, code) GROUP BY 1
) USING (stay_id)
"""

PROFILE_DRG_SCREENED = f"""{COMMON_CTES}, {CLAIMS_CTES},
screen AS (SELECT indicatorname, unnest(drgscreen) AS entry FROM indicator_setting),
reason AS (
    SELECT drg, list(indicatorname) AS reasons
    FROM (SELECT DISTINCT drg FROM final_claim) JOIN screen ON drg BETWEEN entry.lowdrg AND entry.highdrg GROUP BY 1),
screened_stay AS (
    SELECT stay_id, drg, indicators, list_intersect(indicators, coalesce(reasons, [])) AS removed
    FROM stay LEFT JOIN final_claim USING (stay_id) LEFT JOIN reason USING (drg))
SELECT {STAY_ID}, drg, len(removed)::INT AS screened,
    {", ".join(f"('{name}' IN indicators AND '{name}' NOT IN removed)::INT AS {name}" for name in INDICATORS.names)}
FROM screened_stay
"""

PROFILE_REVISED_INDICATORS = f"""{COMMON_CTES}
SELECT {STAY_ID}, {indicator_columns(PATIENT_SAFETY.indicators)} FROM full_flags
"""

PROFILE_FIRST_DAY = f"""{COMMON_CTES},
deadline AS (
    SELECT patienthealthsystemstayid AS stay_id, min(unitadmittime) + INTERVAL 24 HOUR AS cutoff
    FROM patient WHERE patienthealthsystemstayid IS NOT NULL GROUP BY 1)
SELECT {STAY_ID}, cutoff, {INDICATOR_COLUMNS} FROM (
    SELECT stay_id, cutoff, list(flag) FILTER (chartedtime <= cutoff) AS flags
    FROM deadline LEFT JOIN cut_hit USING (stay_id) GROUP BY 1, 2)
"""

LATE_ONSET_INDICATORS = f"""{COMMON_CTES},
deadline AS (
    SELECT patienthealthsystemstayid AS stay_id, min(unitadmittime) + INTERVAL 48 HOUR AS cutoff
    FROM patient GROUP BY 1)
SELECT {STAY_ID}, indicatorname, cutoff, min(chartedtime) AS first_charted
FROM cut_hit JOIN feed USING (flag) JOIN stay USING (stay_id) JOIN deadline USING (stay_id)
WHERE list_contains(indicators, indicatorname)
GROUP BY 1, 2, 3 HAVING bool_and(coalesce(chartedtime > cutoff, false))
"""

PROFILE_AT_DISCHARGE = f"""{COMMON_CTES},
last_charting AS (
    FROM cut_hit
    QUALIFY rank() OVER (PARTITION BY stay_id, code ORDER BY chartedtime DESC NULLS LAST, diagnosisid DESC) = 1)
SELECT {STAY_ID}, {INDICATOR_COLUMNS} FROM stay_key
LEFT JOIN (SELECT stay_id, list(flag) AS flags FROM last_charting WHERE activeupondischarge GROUP BY 1) USING (stay_id)
"""

PROFILE_WITH_LOOKBACK = f"""{COMMON_CTES}
SELECT {STAY_ID}, prior_stays, {INDICATOR_COLUMNS} FROM (
    SELECT s.stay_id, count(p.stay_id) AS prior_stays, any_value(s.flags) || flatten(list(p.flags)) AS flags
    FROM stay s LEFT JOIN stay p ON p.uniquepid = s.uniquepid AND p.hospitaladmittime < s.hospitaladmittime
        AND p.hospitaladmittime >= s.hospitaladmittime - INTERVAL 365 DAY
    GROUP BY 1)
"""

PROFILE_FROM_CLAIMS = f"{COMMON_CTES}, {CLAIMS_CTES} SELECT {STAY_ID}, claimid, {INDICATOR_COLUMNS} FROM claim_flags"

PROFILE_VIA_CROSSWALK = f"""{COMMON_CTES},
contribution AS (
    SELECT patientunitstayid, code, NULL::BIGINT AS translated_id FROM full_code
    UNION ALL
    SELECT patientunitstayid, code, diagnosisid
    FROM piece JOIN (SELECT code, unnest(newcodes) AS token FROM code_dictionary) USING (token)
    WHERE token <> '' AND diagnosisid NOT IN (SELECT diagnosisid FROM full_code))
SELECT {STAY_ID}, translated, {INDICATOR_COLUMNS} FROM (
    SELECT stay_id, count(DISTINCT translated_id) AS translated, {flag_list()} AS flags
    FROM unit LEFT JOIN contribution USING (patientunitstayid) LEFT JOIN span ON code BETWEEN low AND high
    WHERE stay_id IS NOT NULL GROUP BY 1)
"""

SCAN_PATIENT = (
    "SELECT patientunitstayid, patienthealthsystemstayid, uniquepid FROM patient"
)

SCAN_DIAGNOSIS = "SELECT patientunitstayid, icd9code FROM diagnosis"

SORT_BY_STAY = f"{SCAN_PATIENT} ORDER BY patienthealthsystemstayid NULLS LAST"

FILTER_NONEMPTY_CODE = f"{SCAN_DIAGNOSIS} WHERE icd9code <> ''"

STR_TRUNCATE = f"SELECT *, substr(icd9code, 1, 5) AS head FROM ({FILTER_NONEMPTY_CODE})"

STR_TRIM_CHARS = f"SELECT *, trim(head, ', ') AS code FROM ({STR_TRUNCATE})"

JOIN_DIAGNOSIS_STAY = """
SELECT patientunitstayid, icd9code, patienthealthsystemstayid FROM diagnosis JOIN patient USING (patientunitstayid)
"""

PROJECT_STAGES = f"""{COMMON_CTES}, {_CODE_LOOKUP}
SELECT patientunitstayid, icd9code, code, flags, indicators
FROM cut_code JOIN (SELECT *, {indicator_list()} AS indicators FROM code_lookup) USING (code)
"""


def _build_match_sql(kind: str) -> str:
    return f"""{COMMON_CTES}
    SELECT diagnosisid, code, flag FROM full_code JOIN (
        SELECT DISTINCT code, flag FROM full_code JOIN span ON code BETWEEN low AND high WHERE kind = '{kind}'
    ) USING (code)
    """


MATCH_EXACT = _build_match_sql("exact")
MATCH_RANGE = _build_match_sql("range")
MATCH_LIST = _build_match_sql("list")

FLAG_SPARSE = (
    f"{COMMON_CTES}, {_CODE_LOOKUP} SELECT code, {FLAG_COLUMNS} FROM code_lookup"
)

AGG_FLAG_MAX = f"""{COMMON_CTES}
SELECT patientunitstayid, {FLAG_COLUMNS} FROM (
    SELECT patientunitstayid, {flag_list()} AS flags
    FROM cut_code LEFT JOIN span ON code BETWEEN low AND high GROUP BY 1)
"""

JOIN_PATIENT_SPINE = f"""{COMMON_CTES}
SELECT uniquepid, patienthealthsystemstayid, {FLAG_COLUMNS}
FROM patient LEFT JOIN cut_flags ON stay_id = patienthealthsystemstayid
"""


def _build_resolution_sql(indicators) -> str:
    input_flags = sorted(
        {
            flag
            for indicator in indicators
            for flag in indicator.any_of + indicator.unless
        }
    )
    return f"""{COMMON_CTES}
    SELECT {STAY_ID}, list_sort(list_intersect(flags, {input_flags})) AS flags, {indicator_columns(indicators)}
    FROM cut_flags
    """


FLAG_ZERO_FILL = _build_resolution_sql(SINGLE_FLAG)
FLAG_ANY_OF = _build_resolution_sql(COMPOSITE)
FLAG_HIERARCHY = _build_resolution_sql(SUPPRESSIBLE)
