"""DuckDB reference queries for the maintenance jobs."""

from wardlens.rules.sql import (
    COMMON_CTES,
    INDICATOR_COLUMNS,
    STAY_ID,
    flag_list,
    indicator_list,
)

DIAGNOSIS_CHANGE_MERGE = """
SELECT diagnosisid, patientunitstayid, icd9code, diagnosispriority, changeid AS last_changeid
FROM (FROM diagnosis UNION ALL BY NAME FROM diagnosis_change)
QUALIFY row_number() OVER (PARTITION BY diagnosisid ORDER BY changeid DESC NULLS LAST) = 1
    AND changetype IS DISTINCT FROM 'D'
"""

_CORRECTED_FLAGS_CTE = f"""
corrected_flags AS (
    SELECT stay_id, {flag_list()} AS flags FROM unit LEFT JOIN (
        SELECT * FROM ({DIAGNOSIS_CHANGE_MERGE}) JOIN span ON trim(substr(icd9code, 1, 5), ', ') BETWEEN low AND high
    ) USING (patientunitstayid) WHERE stay_id IS NOT NULL GROUP BY 1)
"""

PROFILE_INCREMENTAL_REFRESH = f"{COMMON_CTES}, {_CORRECTED_FLAGS_CTE} SELECT {STAY_ID}, {INDICATOR_COLUMNS} FROM corrected_flags"

PROFILE_SNAPSHOT_DIFF = f"""{COMMON_CTES}, {_CORRECTED_FLAGS_CTE}
SELECT {STAY_ID}, list_filter(now, lambda name: name NOT IN indicators) AS gained,
    list_filter(indicators, lambda name: name NOT IN now) AS lost, burden AS old_burden, len(now)::INT AS new_burden
FROM stay JOIN (SELECT stay_id, {indicator_list()} AS now FROM corrected_flags) USING (stay_id)
WHERE indicators <> now
"""

PROFILE_VERSION_HISTORY = f"""{COMMON_CTES},
arrival AS (SELECT DISTINCT stay_id, loadedtime::DATE AS day, flag FROM cut_hit),
daily_state AS (
    SELECT stay_id, day, {indicator_list()} AS indicators FROM (
        SELECT a.stay_id, a.day, list(b.flag) AS flags
        FROM arrival a JOIN arrival b ON b.stay_id = a.stay_id AND b.day <= a.day GROUP BY 1, 2)),
changed AS (
    SELECT * FROM daily_state
    QUALIFY indicators IS DISTINCT FROM lag(indicators) OVER (PARTITION BY stay_id ORDER BY day))
SELECT {STAY_ID}, row_number() OVER by_day::INT AS version, day AS valid_from, lead(day) OVER by_day AS valid_to,
    indicators
FROM changed WINDOW by_day AS (PARTITION BY stay_id ORDER BY day)
"""

PROFILE_AS_LOADED_ON = f"""
SELECT * EXCLUDE (valid_to) FROM ({PROFILE_VERSION_HISTORY}) WHERE valid_from <= DATE '2014-12-31'
QUALIFY version = max(version) OVER (PARTITION BY patienthealthsystemstayid)
"""

PROFILE_MONTHLY_BACKFILL = f"""{COMMON_CTES}
SELECT coalesce(strftime(hospitaladmittime, '%Y-%m'), 'unknown') AS admit_month, count(*) AS stays,
    count(*) FILTER (burden > 0) AS flagged_stays, sum(burden)::BIGINT AS total_burden
FROM stay GROUP BY 1
"""

PROBLEM_LIST_COMPACTION = """
SELECT patientunitstayid, icd9code, count(DISTINCT diagnosisid) AS entries,
    min(chartedtime) AS first_charted, max(chartedtime) AS last_charted,
    first(diagnosispriority ORDER BY chartedtime DESC NULLS LAST, diagnosisid DESC) AS diagnosispriority,
    first(activeupondischarge ORDER BY chartedtime DESC NULLS LAST, diagnosisid DESC) AS activeupondischarge
FROM diagnosis WHERE patientunitstayid IS NOT NULL AND icd9code <> '' GROUP BY 1, 2
"""

EXPORT_BEFORE_PSEUDONYMS = f"""{COMMON_CTES},
coarse AS (
    SELECT stay_id, uniquepid, flags, hospitalregion, gender, if(age_band > 90, 90, age_band) AS decade,
        year(hospitaladmittime)::INT AS year
    FROM stay LEFT JOIN hospital USING (hospitalid)),
judged AS (
    SELECT *, count(DISTINCT uniquepid) OVER (PARTITION BY hospitalregion, gender, decade, year) < 5 AS masked
    FROM coarse)
SELECT 'stay:' || stay_id AS stay_token, 'person:' || uniquepid AS person_token,
    if(masked, NULL, hospitalregion) AS hospitalregion, if(masked, NULL, gender) AS gender,
    if(masked, NULL, decade) AS age_band, if(masked, NULL, year) AS admit_year, masked, {INDICATOR_COLUMNS}
FROM judged
"""
