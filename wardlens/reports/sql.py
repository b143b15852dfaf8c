"""DuckDB SQL reference queries for the report jobs."""

from wardlens.rules.sql import COMMON_CTES, STAY_ID

COMORBIDITY_PREVALENCE = f"""{COMMON_CTES}
SELECT indicatorname, count(*) FILTER (present = 1) AS stays, avg(present) AS stay_share,
    count(DISTINCT uniquepid) FILTER (present = 1) AS persons,
    persons / nullif(count(DISTINCT uniquepid), 0) AS person_share
FROM indicator LEFT JOIN stay_indicator USING (indicatorname) GROUP BY 1
"""

PREVALENCE_BY_STRATA = f"""{COMMON_CTES}
SELECT grouping(hospitalregion, gender, age_band)::INT AS totalled, hospitalregion, gender, age_band, indicatorname,
    count(*) AS stays, sum(present)::BIGINT AS cases, avg(present) AS prevalence
FROM stay_indicator LEFT JOIN hospital USING (hospitalid)
GROUP BY indicatorname, CUBE (hospitalregion, gender, age_band)
"""

STANDARDIZED_PREVALENCE = f"""{COMMON_CTES},
weighted AS (
    SELECT hospitalid, indicatorname, present,
        count(*) OVER (PARTITION BY indicatorname, gender, age_band)
            / count(*) OVER (PARTITION BY indicatorname, gender, age_band, hospitalid) AS weight
    FROM stay_indicator WHERE hospitalid IS NOT NULL)
SELECT hospitalid, indicatorname, count(*) AS stays, avg(present) AS crude,
    sum(weight * present) / sum(weight) AS standardized
FROM weighted GROUP BY 1, 2
"""

PREVALENCE_MONTHLY_TREND = f"""{COMMON_CTES},
monthly AS (
    SELECT date_trunc('month', hospitaladmittime)::DATE AS admit_month, indicatorname, count(*) AS stays,
        sum(present)::BIGINT AS cases, avg(present) AS prevalence
    FROM stay_indicator WHERE hospitaladmittime IS NOT NULL GROUP BY 1, 2)
SELECT *, prevalence / nullif(baseline, 0) AS ratio FROM (
    SELECT m.*, sum(b.cases) / sum(b.stays) AS baseline
    FROM monthly m LEFT JOIN monthly b ON b.indicatorname = m.indicatorname
        AND b.admit_month < m.admit_month AND b.admit_month >= m.admit_month - INTERVAL 12 MONTH
    GROUP BY ALL)
"""

COMORBIDITY_INDEX_SCORE = f"""{COMMON_CTES}
SELECT {STAY_ID}, score, cume_dist() OVER (ORDER BY score) AS overall_percentile,
    cume_dist() OVER (PARTITION BY hospitalid ORDER BY score) AS hospital_percentile
FROM (
    SELECT stay_id, hospitalid, coalesce(sum(present * weight), 0)::BIGINT AS score
    FROM stay_indicator LEFT JOIN indicator_setting USING (indicatorname) GROUP BY 1, 2)
"""

COMORBIDITY_PAIRS = f"""{COMMON_CTES},
pair AS (
    SELECT a.indicatorname AS indicator_a, b.indicatorname AS indicator_b
    FROM indicator a JOIN indicator b ON a.indicatorname < b.indicatorname),
seen AS (
    SELECT a.indicatorname AS indicator_a, b.indicatorname AS indicator_b, a.present AS x, b.present AS y
    FROM stay_indicator a JOIN stay_indicator b USING (stay_id))
SELECT indicator_a, indicator_b, count(*) FILTER (x = 1) AS stays_a, count(*) FILTER (y = 1) AS stays_b,
    count(*) FILTER (x * y = 1) AS stays_both, avg(x * y) / nullif(avg(x) * avg(y), 0) AS lift,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS phi
FROM pair LEFT JOIN seen USING (indicator_a, indicator_b) GROUP BY 1, 2
"""

TOP_COMORBIDITY_PATTERNS = f"""{COMMON_CTES}
SELECT age_band, row_number() OVER (PARTITION BY age_band ORDER BY stays DESC, pattern)::INT AS place,
    pattern, stays, death_rate
FROM (
    SELECT age_band, array_to_string(indicators, '+') AS pattern, count(*) AS stays, avg(died) AS death_rate
    FROM stay WHERE burden >= 2 GROUP BY 1, 2)
QUALIFY place <= 20
"""

COMORBIDITY_ONSET_ORDER = f"""{COMMON_CTES},
onset AS (
    SELECT uniquepid, indicatorname, min(hospitaladmittime)::DATE AS day FROM stay_indicator WHERE present = 1
    GROUP BY 1, 2)
SELECT a.indicatorname AS earlier_indicator, b.indicatorname AS later_indicator,
    count(*) FILTER (a.day < b.day) AS persons, count(*) FILTER (a.day > b.day) AS reverse_persons,
    quantile_cont(b.day - a.day, 0.5) FILTER (a.day < b.day) AS median_days
FROM onset a JOIN onset b USING (uniquepid) GROUP BY 1, 2 HAVING persons > 0
"""

EXACT_PERSONS_BY_INDICATOR = f"""{COMMON_CTES}
SELECT indicatorname, hospitalid, count(*) AS stays, count(DISTINCT uniquepid) AS persons
FROM stay_indicator WHERE present = 1 AND uniquepid IS NOT NULL AND hospitalid IS NOT NULL
GROUP BY indicatorname, ROLLUP (hospitalid)
"""

SORTED_STAY_LENGTHS = f"""{COMMON_CTES}
SELECT indicatorname, present AS indicator_value, list(stay_days ORDER BY stay_days) AS stay_days
FROM stay_indicator WHERE stay_days IS NOT NULL GROUP BY 1, 2
"""

HOSPITAL_CENSUS_BURDEN = f"""{COMMON_CTES},
sojourn AS (
    SELECT hospitalid, hospitaladmittime::DATE AS came, hospitaldischargetime::DATE AS went, burden FROM stay
    WHERE hospitalid IS NOT NULL AND coalesce(hospitaldischargetime, hospitaladmittime) >= hospitaladmittime),
busy_day(hospitalid, census_day) AS (
    SELECT hospitalid, came FROM sojourn UNION SELECT hospitalid, went FROM sojourn WHERE went IS NOT NULL)
SELECT hospitalid, census_day, count(*) FILTER (came = census_day) AS admissions,
    count(*) FILTER (went = census_day) AS discharges, count(*) FILTER (stays_on) AS census,
    sum(if(stays_on, burden, 0))::BIGINT AS total_burden, avg(burden) FILTER (stays_on) AS mean_burden
FROM (
    SELECT *, went IS DISTINCT FROM census_day AS stays_on FROM busy_day JOIN sojourn USING (hospitalid)
    WHERE census_day BETWEEN came AND coalesce(went, census_day))
GROUP BY 1, 2
"""
