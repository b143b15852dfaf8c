"""DuckDB SQL equivalents of the audit jobs."""

from wardlens.rules.sql import (
    CLAIMS_CTES,
    COMMON_CTES,
    UNNEST_INDICATORS,
    STAY_ID,
    flag_list,
    indicator_list,
)

_CUSTOM_HITS_CTE = """
stay_cut_code AS (
    SELECT DISTINCT stay_id, code FROM cut_code JOIN unit USING (patientunitstayid) WHERE stay_id IS NOT NULL),
local_hit AS (
    SELECT DISTINCT stay_id, ruleid, ruleset, flag FROM stay_cut_code JOIN (
        SELECT * FROM (SELECT DISTINCT code FROM stay_cut_code) JOIN code_rule ON CASE kind
            WHEN 'exact' THEN code = lowcode
            WHEN 'range' THEN code BETWEEN lowcode AND highcode
            WHEN 'list' THEN list_contains(codelist, code) END
    ) USING (code))
"""

_CUSTOM_INDICATORS_CTE = f"""{_CUSTOM_HITS_CTE},
held AS (
    SELECT ruleset, stay_id, indicatorname FROM local_hit JOIN indicator_rule USING (ruleset, flag)
    GROUP BY ALL HAVING bool_or(effect = 'set') AND NOT bool_or(effect = 'suppress'))
"""

PROFILE_CUSTOM_RULES = f"""{COMMON_CTES}, {_CUSTOM_INDICATORS_CTE}
SELECT ruleset, {STAY_ID}, {flag_list("indicatorname")} AS indicators, count(indicatorname)::INT AS burden
FROM (SELECT stay_id, unnest((SELECT list(DISTINCT ruleset) FROM indicator_rule)) AS ruleset FROM stay_key)
LEFT JOIN held USING (ruleset, stay_id) GROUP BY 1, 2
"""

CUSTOM_RULE_AUDIT = f"""{COMMON_CTES}, {_CUSTOM_HITS_CTE}
SELECT ruleid, any_value(coalesce(CASE kind
        WHEN 'exact' THEN lowcode IS NOT NULL
        WHEN 'range' THEN lowcode <= highcode
        WHEN 'list' THEN list_count(codelist) > 0 END, false)) AS usable,
    count(stay_id) AS stays, count(*) FILTER (finders = 1) AS sole_stays
FROM code_rule LEFT JOIN (
    SELECT ruleid, stay_id, count(*) OVER (PARTITION BY stay_id, ruleset, flag) AS finders FROM local_hit
) USING (ruleid) GROUP BY 1
"""

RULE_SET_COMPARISON = f"""{COMMON_CTES}, {_CUSTOM_INDICATORS_CTE},
compared AS (SELECT list(DISTINCT indicatorname) FROM indicator_rule WHERE ruleset IN ('registry_v1', 'registry_v2')),
verdict AS (
    SELECT indicatorname, stay_id,
        count(*) FILTER (ruleset = 'registry_v1') > 0 AS was, count(*) FILTER (ruleset = 'registry_v2') > 0 AS now
    FROM (SELECT stay_id, unnest((FROM compared)) AS indicatorname FROM stay_key)
    LEFT JOIN held USING (indicatorname, stay_id) GROUP BY 1, 2)
SELECT indicatorname, count(*) FILTER (was AND now) AS kept, count(*) FILTER (was AND NOT now) AS lost,
    count(*) FILTER (now AND NOT was) AS gained, count(*) FILTER (NOT was AND NOT now) AS never_set
FROM (SELECT unnest((FROM compared)) AS indicatorname) LEFT JOIN verdict USING (indicatorname) GROUP BY 1
"""

RULE_HIT_COUNTS = f"""{COMMON_CTES}
SELECT DISTINCT flag, first_code, kind,
    (SELECT count(DISTINCT stay_id) FROM cut_hit h WHERE h.flag = s.flag AND h.first_code = s.first_code) AS cut_stays,
    (SELECT count(DISTINCT stay_id) FROM full_hit h WHERE h.flag = s.flag AND h.first_code = s.first_code) AS full_stays
FROM span s
"""

INDICATOR_EVIDENCE = f"""{COMMON_CTES}
SELECT {STAY_ID}, indicatorname, {flag_list("code")} AS codes, count(DISTINCT diagnosisid) AS diagnoses,
    min(diagnosisid) AS lowest_diagnosisid, min(chartedtime) AS first_charted, max(chartedtime) AS last_charted
FROM cut_hit JOIN feed USING (flag) JOIN stay USING (stay_id)
WHERE list_contains(indicators, indicatorname) GROUP BY 1, 2
"""

UNMATCHED_CODE_RANKING = f"""{COMMON_CTES}
SELECT hospitalid, row_number() OVER (PARTITION BY hospitalid ORDER BY unit_stays DESC, code)::INT AS place,
    code, unit_stays
FROM (
    SELECT hospitalid, code, count(DISTINCT patientunitstayid) AS unit_stays
    FROM cut_code JOIN patient USING (patientunitstayid)
    WHERE hospitalid IS NOT NULL AND code <> '' AND code NOT IN (SELECT code FROM cut_hit) GROUP BY 1, 2)
QUALIFY place <= 20
"""


def _build_crosstab_cte(
    left_name: str, left_table: str, right_name: str, right_table: str
) -> str:
    return f"""
    both_views AS (
        SELECT {UNNEST_INDICATORS}, {indicator_list("a.flags")} AS in_a, {indicator_list("b.flags")} AS in_b
        FROM {left_table} a JOIN {right_table} b USING (stay_id)),
    cells AS (
        SELECT indicatorname, count(*) FILTER (a AND b) AS in_both, count(*) FILTER (a AND NOT b) AS {left_name}_only,
            count(*) FILTER (b AND NOT a) AS {right_name}_only, count(*) FILTER (NOT a AND NOT b) AS in_neither
        FROM indicator LEFT JOIN (
            SELECT indicatorname, indicatorname IN in_a AS a, indicatorname IN in_b AS b FROM both_views
        ) USING (indicatorname) GROUP BY 1)
    """


TRUNCATION_LOSS_REPORT = f"""{COMMON_CTES}, {_build_crosstab_cte("cut", "cut_flags", "full", "full_flags")}
SELECT *, full_only / nullif(in_both + full_only, 0) AS lost_share FROM cells
"""

CHART_CLAIM_AGREEMENT = f"""{COMMON_CTES}, {CLAIMS_CTES}, {_build_crosstab_cte("chart", "full_flags", "claim", "claim_flags")}
SELECT indicatorname, in_both, chart_only, claim_only, in_neither, (observed - chance) / nullif(1 - chance, 0) AS kappa
FROM (
    SELECT *, nullif(in_both + chart_only + claim_only + in_neither, 0) AS n, (in_both + in_neither) / n AS observed,
        (in_both + chart_only) / n AS p, (in_both + claim_only) / n AS q, p * q + (1 - p) * (1 - q) AS chance
    FROM cells)
"""

CODE_VALIDITY_AUDIT = f"""{COMMON_CTES}
SELECT f.code, CASE
        WHEN d.code IS NULL THEN 'unknown'
        WHEN chartedtime IS NULL THEN 'undated'
        WHEN chartedtime::DATE < validfrom THEN 'premature'
        WHEN chartedtime::DATE > validto THEN 'retired'
        ELSE 'valid' END AS status,
    count(DISTINCT diagnosisid) AS diagnoses, min(chartedtime)::DATE AS first_day, max(chartedtime)::DATE AS last_day
FROM full_code f LEFT JOIN code_dictionary d ON d.code = f.code GROUP BY 1, 2
"""

_CHECKS = {
    "null_stay_id": ("patient", "patienthealthsystemstayid IS NULL"),
    "null_person_id": ("patient", "uniquepid IS NULL"),
    "unknown_hospital": (
        "patient",
        "hospitalid IS NOT NULL AND hospitalid NOT IN (SELECT hospitalid FROM hospital)",
    ),
    "negative_stay": ("patient", "hospitaldischargetime < hospitaladmittime"),
    "mixed_person_stay": (
        "patient",
        """patienthealthsystemstayid IN (
            SELECT patienthealthsystemstayid FROM patient GROUP BY 1 HAVING count(DISTINCT uniquepid) > 1)""",
    ),
    "no_diagnosis": (
        "patient",
        "(patientunitstayid IN (SELECT patientunitstayid FROM diagnosis)) IS NOT TRUE",
    ),
    "repeated_row": (
        "(SELECT row_number() OVER (PARTITION BY diagnosisid) AS nth FROM diagnosis)",
        "nth > 1",
    ),
    "null_unit": ("diagnosis", "patientunitstayid IS NULL"),
    "unknown_unit": (
        "diagnosis",
        "patientunitstayid IS NOT NULL AND patientunitstayid NOT IN (SELECT patientunitstayid FROM patient)",
    ),
    "empty_code": ("diagnosis", "coalesce(icd9code, '') = ''"),
    "late_load": ("diagnosis", "loadedtime > chartedtime + INTERVAL 24 HOUR"),
}

INPUT_VALIDATION_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked, count(*) FILTER ({failure_condition}) AS failed FROM {table}"
    for name, (table, failure_condition) in _CHECKS.items()
)

DIAGNOSIS_ATTRITION = f"""{COMMON_CTES}
SELECT hospitalid, CASE
        WHEN p.patientunitstayid IS NULL THEN 'unknown_unit'
        WHEN coalesce(icd9code, '') = '' THEN 'empty_code'
        WHEN patienthealthsystemstayid IS NULL THEN 'null_stay'
        WHEN icd9code IN (SELECT icd9code FROM cut_hit) THEN 'flagged'
        WHEN icd9code IN (SELECT icd9code FROM full_hit) THEN 'lost_by_cut'
        ELSE 'no_rule' END AS outcome,
    count(*) AS diagnosis_rows
FROM diagnosis d LEFT JOIN patient p ON p.patientunitstayid = d.patientunitstayid GROUP BY 1, 2
"""

HOSPITAL_CODING_DEPTH = f"""{COMMON_CTES},
stay_depth AS (
    SELECT hospitalid, burden, coalesce(codes, 0) AS depth FROM stay LEFT JOIN (
        SELECT stay_id, count(DISTINCT nullif(code, '')) AS codes FROM cut_code JOIN unit USING (patientunitstayid)
        GROUP BY 1
    ) USING (stay_id))
SELECT hospitalid, count(*) AS stays, count(*) FILTER (depth = 0) AS uncoded_stays, avg(depth) AS mean_depth,
    avg(burden) AS mean_burden, avg(depth) / nullif((SELECT avg(depth) FROM stay_depth), 0) AS depth_ratio
FROM stay_depth GROUP BY 1
"""

CHRONIC_CODING_GAPS = f"""{COMMON_CTES},
lasting AS (
    SELECT * FROM stay_indicator JOIN indicator_setting USING (indicatorname)
    WHERE chronic AND hospitaladmittime IS NOT NULL)
SELECT s.{STAY_ID}, indicatorname, e.stay_id AS last_seen_stay,
    (s.hospitaladmittime::DATE - e.hospitaladmittime::DATE)::INT AS days_since
FROM lasting s JOIN lasting e USING (uniquepid, indicatorname)
WHERE s.present = 0 AND e.present = 1 AND (e.hospitaladmittime, e.stay_id) < (s.hospitaladmittime, s.stay_id)
    AND NOT (indicatorname = 'diabetes_uncomplicated' AND 'diabetes_complicated' IN s.indicators)
    AND NOT (indicatorname = 'solid_tumor' AND 'metastatic_cancer' IN s.indicators)
QUALIFY row_number() OVER (PARTITION BY s.stay_id, indicatorname ORDER BY e.hospitaladmittime DESC, e.stay_id DESC) = 1
"""
