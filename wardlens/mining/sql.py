"""DuckDB SQL reference queries for the mining jobs."""

from wardlens.rules.sql import COMMON_CTES, STAY_ID, indicator_list

LINKED_PERSON_PROFILE = f"""{COMMON_CTES},
link AS (SELECT uniquepid AS a, otherpid AS b FROM person_link UNION SELECT otherpid, uniquepid FROM person_link),
reach(origin, uniquepid) AS (
    SELECT uniquepid, uniquepid FROM patient WHERE uniquepid IS NOT NULL
    UNION
    SELECT origin, b FROM reach JOIN link ON a = uniquepid)
SELECT origin AS uniquepid, master_pid, linked_ids, {indicator_list()} AS indicators FROM (
    SELECT origin, min(uniquepid) AS master_pid, count(DISTINCT uniquepid) AS linked_ids, list(DISTINCT flag) AS flags
    FROM reach JOIN patient USING (uniquepid)
    LEFT JOIN (SELECT DISTINCT patientunitstayid, flag FROM cut_hit) USING (patientunitstayid) GROUP BY 1)
"""

CODE_HIERARCHY_ROLLUP = f"""{COMMON_CTES},
cover(entry, code) AS (
    SELECT code, code FROM code_dictionary
    UNION
    SELECT entry, child.code FROM cover JOIN code_dictionary child ON child.parentcode = cover.code)
SELECT entry AS code, count(DISTINCT cover.code) AS covered_codes, count(DISTINCT stay_id) AS stays,
    count(DISTINCT stay_id) FILTER (cover.code IN (SELECT code FROM full_hit)) AS flagged_stays
FROM cover LEFT JOIN stay_full_code USING (code) GROUP BY entry
"""

FREQUENT_COMORBIDITY_SETS = f"""{COMMON_CTES},
item AS (
    SELECT stay_id, indicatorname, avg(present) OVER (PARTITION BY indicatorname) AS share FROM stay_indicator
    QUALIFY present = 1),
subset(stay_id, itemset, last_name, set_size, by_chance) AS (
    SELECT stay_id, indicatorname, indicatorname, 1, share FROM item
    UNION ALL
    SELECT stay_id, itemset || '+' || indicatorname, indicatorname, set_size + 1, by_chance * share
    FROM subset JOIN item USING (stay_id) WHERE indicatorname > last_name)
SELECT itemset, set_size, count(*) AS stays, count(*) / (SELECT count(*) FROM stay) AS support,
    count(*) / (SELECT count(*) FROM stay) / any_value(by_chance) AS lift
FROM subset GROUP BY 1, 2 HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM stay)
"""

_CODE_PAIRS = """
code_pair AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS stays
    FROM stay_full_code a JOIN stay_full_code b ON a.stay_id = b.stay_id AND a.code <> b.code GROUP BY 1, 2)
"""

APPROX_FREQUENT_CODE_PAIRS = f"""{COMMON_CTES}, {_CODE_PAIRS}
SELECT * FROM code_pair WHERE code_a < code_b AND 500 * stays >= (SELECT count(DISTINCT stay_id) FROM stay_full_code)
"""

CODE_NETWORK_EDGES = (
    f"{COMMON_CTES}, {_CODE_PAIRS} SELECT * FROM code_pair WHERE stays >= 3"
)

_CODE_SETS = """
code_set AS (SELECT stay_id, list_sort(list(code)) AS codes FROM stay_full_code GROUP BY 1 HAVING count(*) >= 6)
"""

SIMILAR_STAY_PAIRS = f"""{COMMON_CTES}, {_CODE_SETS},
member AS (SELECT stay_id, len(codes) AS size, unnest(codes) AS code FROM code_set)
SELECT a.stay_id AS stay_a, b.stay_id AS stay_b, count(*)::INT AS shared_codes,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM member a JOIN member b ON a.code = b.code AND a.stay_id < b.stay_id
GROUP BY a.stay_id, b.stay_id, a.size, b.size HAVING 17 * count(*) >= 7 * (a.size + b.size)
"""

IDENTICAL_STAY_GROUPS = f"""{COMMON_CTES}, {_CODE_SETS}
SELECT {STAY_ID}, min(stay_id) OVER same AS first_stay, count(*) OVER same AS copies, codes
FROM code_set WINDOW same AS (PARTITION BY codes) QUALIFY copies > 1
"""

NEWER_CODE_RULE_DERIVATION = rf"""{COMMON_CTES},
newer_token AS (
    SELECT diagnosisid, token FROM piece WHERE regexp_full_match(token, '[A-Z][0-9]{{2}}(\.[0-9A-Z]{{1,4}})?')
    EXCEPT SELECT diagnosisid, token FROM full_code),
dual_coded AS (
    SELECT diagnosisid, min(code) AS code, min(n.token) AS newer_code,
        count(*) OVER (PARTITION BY min(n.token)) AS diagnoses
    FROM full_code JOIN newer_token n USING (diagnosisid)
    GROUP BY 1 HAVING count(DISTINCT code) = 1 AND count(DISTINCT n.token) = 1),
listed AS (SELECT unnest(newcodes) AS newer_code, flag FROM code_dictionary JOIN span ON code BETWEEN low AND high)
SELECT newer_code, flag, diagnoses, count(DISTINCT diagnosisid) AS flagged, flagged > diagnoses / 2 AS adopted,
    count(listed.flag) > 0 AS confirmed
FROM dual_coded JOIN span ON code BETWEEN low AND high LEFT JOIN listed USING (newer_code, flag) GROUP BY 1, 2, 3
"""
