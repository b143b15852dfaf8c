"""DuckDB SQL reference queries for the study jobs."""

from wardlens.rules.sql import CLAIMS_CTES, COMMON_CTES, STAY_ID, indicator_list

HEART_FAILURE_COHORT = f"""{COMMON_CTES}
SELECT uniquepid, {STAY_ID}, hospitaladmittime, age_years, burden,
    count(*) OVER (PARTITION BY uniquepid) AS eligible_stays
FROM stay
WHERE 'congestive_heart_failure' IN indicators AND 'metastatic_cancer' NOT IN indicators AND age_years >= 18
    AND uniquepid IS NOT NULL AND hospitaladmittime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uniquepid ORDER BY hospitaladmittime, stay_id) = 1
"""

COHORT_BASELINE_TABLE = f"""{COMMON_CTES},
observation AS (
    SELECT hospitalid, indicatorname AS variable, present AS value
    FROM indicator LEFT JOIN stay_indicator USING (indicatorname)
    UNION ALL SELECT hospitalid, 'age_years', age_years FROM stay
    UNION ALL SELECT hospitalid, 'burden', burden FROM stay
    UNION ALL VALUES (NULL, 'age_years', NULL), (NULL, 'burden', NULL)),
grouped AS (
    SELECT variable, if(teachingstatus, value, NULL) AS a, if(NOT teachingstatus, value, NULL) AS b
    FROM observation LEFT JOIN hospital USING (hospitalid))
SELECT variable, count(a) AS n_a, avg(a) AS mean_a, stddev_samp(a) AS sd_a,
    count(b) AS n_b, avg(b) AS mean_b, stddev_samp(b) AS sd_b,
    (mean_a - mean_b) / nullif(sqrt((var_samp(a) + var_samp(b)) / 2), 0) AS std_difference
FROM grouped GROUP BY 1
"""

CARE_EPISODE_PROFILE = f"""{COMMON_CTES},
timed AS (
    SELECT uniquepid, stay_id, flags, hospitaladmittime AS admitted,
        if(hospitaldischargetime > hospitaladmittime, hospitaldischargetime, hospitaladmittime) AS left_at
    FROM stay WHERE uniquepid IS NOT NULL AND hospitaladmittime IS NOT NULL),
opener AS (
    SELECT * FROM timed s WHERE NOT EXISTS (
        FROM timed e WHERE e.uniquepid = s.uniquepid AND (e.admitted, e.stay_id) < (s.admitted, s.stay_id)
            AND s.admitted <= e.left_at + INTERVAL 24 HOUR))
SELECT * EXCLUDE (flags), {indicator_list()} AS indicators FROM (
    SELECT o.stay_id AS episode_id, o.uniquepid, count(*) AS stays, min(s.admitted) AS started,
        max(s.left_at) AS ended, flatten(list(s.flags)) AS flags
    FROM timed s ASOF JOIN opener o ON s.uniquepid = o.uniquepid AND s.admitted >= o.admitted GROUP BY 1, 2)
"""

READMISSION_30_DAY = f"""{COMMON_CTES}
SELECT s.{STAY_ID}, s.burden, (r.stay_id IS NOT NULL)::INT AS readmitted, r.stay_id AS readmission_stay,
    r.burden AS readmission_burden,
    date_diff('microsecond', s.hospitaldischargetime, r.hospitaladmittime) / 86400e6 AS gap_days
FROM stay s LEFT JOIN stay r ON r.uniquepid = s.uniquepid
    AND r.hospitaladmittime > s.hospitaldischargetime + INTERVAL 24 HOUR
    AND r.hospitaladmittime <= s.hospitaldischargetime + INTERVAL 720 HOUR
WHERE s.died = 0 AND s.uniquepid IS NOT NULL AND s.stay_days IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.stay_id ORDER BY r.hospitaladmittime, r.stay_id) = 1
"""

OUTCOMES_BY_BURDEN = f"""{COMMON_CTES}, {CLAIMS_CTES}
SELECT burden, count(*) AS stays, avg(died) AS death_rate, quantile_cont(stay_days, 0.5) AS median_days,
    quantile_cont(stay_days, 0.9) AS p90_days, count(totalcharges) AS billed_stays, avg(totalcharges) AS mean_charges
FROM stay LEFT JOIN final_claim USING (stay_id) GROUP BY 1
"""

MORTALITY_BY_COMORBIDITY = f"""{COMMON_CTES},
cells AS (
    SELECT indicatorname, hospitalid, count(*) AS n,
        count(*) FILTER (present = 1 AND died = 1) AS a, count(*) FILTER (present = 1 AND died = 0) AS b,
        count(*) FILTER (present = 0 AND died = 1) AS c, count(*) FILTER (present = 0 AND died = 0) AS d
    FROM indicator LEFT JOIN (FROM stay_indicator WHERE died IS NOT NULL) USING (indicatorname) GROUP BY 1, 2),
pooled AS (
    SELECT indicatorname, sum(a)::BIGINT AS a, sum(b)::BIGINT AS b, sum(c)::BIGINT AS c, sum(d)::BIGINT AS d,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_ratio
    FROM cells GROUP BY 1)
SELECT indicatorname, a AS died_with, b AS alive_with, c AS died_without, d AS alive_without,
    if(least(a, b, c, d) > 0, a * d / (b * c), NULL) AS odds_ratio,
    odds_ratio / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_low,
    odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_high, adjusted_ratio
FROM pooled
"""

HOSPITAL_STANDARDIZED_MORTALITY = f"""{COMMON_CTES}
SELECT hospitalid, count(*) AS stays, sum(died)::BIGINT AS observed, sum(risk) AS expected,
    observed / nullif(expected, 0) AS ratio, (observed - expected) / nullif(sqrt(sum(risk * (1 - risk))), 0) AS z_score
FROM (
    SELECT hospitalid, died, avg(died) OVER (PARTITION BY age_band, least(burden, 5)) AS risk
    FROM stay WHERE died IS NOT NULL AND hospitalid IS NOT NULL)
GROUP BY 1
"""

SURVIVAL_BY_BURDEN = f"""{COMMON_CTES},
ending AS (
    SELECT least(burden, 5) AS burden_band, ceil(stay_days)::INT AS end_day, died,
        count(*) OVER (PARTITION BY least(burden, 5) ORDER BY ceil(stay_days) DESC) AS at_risk
    FROM stay WHERE died IS NOT NULL AND stay_days IS NOT NULL)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY burden_band ORDER BY end_day) AS survival FROM (
    SELECT burden_band, end_day, at_risk, count(*) FILTER (died = 1) AS deaths, count(*) FILTER (died = 0) AS discharges
    FROM ending GROUP BY 1, 2, 3)
"""

INDEX_SCORE_VALIDATION = f"""{COMMON_CTES},
subject AS (
    SELECT unnest([hospitalid, NULL]) AS scope, stay_id, died, burden, coalesce(sum(present * weight), 0) AS score
    FROM stay_indicator LEFT JOIN indicator_setting USING (indicatorname)
    WHERE died IS NOT NULL AND hospitalid IS NOT NULL GROUP BY hospitalid, stay_id, died, burden),
placement AS (
    SELECT a.scope, a.died, avg(sign((a.score - b.score) * (a.died - b.died)) + 1) / 2 AS by_score,
        avg(sign((a.burden - b.burden) * (a.died - b.died)) + 1) / 2 AS by_burden
    FROM subject a LEFT JOIN subject b ON a.scope IS NOT DISTINCT FROM b.scope AND b.died = 1 - a.died
    GROUP BY a.scope, a.died, a.stay_id
    UNION ALL SELECT NULL, NULL, NULL, NULL)
SELECT scope AS hospitalid, count(*) FILTER (died = 1) AS deaths, count(*) FILTER (died = 0) AS survivors,
    avg(by_score) FILTER (died = 0) AS score_auc, avg(by_burden) FILTER (died = 0) AS burden_auc,
    sqrt(var_samp(by_score - by_burden) FILTER (died = 1) / deaths
        + var_samp(by_score - by_burden) FILTER (died = 0) / survivors) AS difference_se
FROM placement GROUP BY 1
"""
