"""DuckDB reference query for the diagnosis CSV import."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 6)

DIAGNOSIS_EXPORT_IMPORT = f"""
WITH line AS (
    SELECT lineid, rawline, regexp_full_match(rawline, '{_RECORD_PATTERN}') AS well_formed,
        list_transform([raw.a, raw.b, raw.c, raw.d, raw.e, raw.f],
            lambda text: nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')) AS field
    FROM (SELECT *, regexp_extract(rawline, '^{_RECORD_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f']) AS raw
        FROM diagnosis_export)),
checked AS (
    SELECT lineid, field, CASE
        WHEN coalesce(rawline, '') = '' THEN 'blank'
        WHEN rawline = 'diagnosisid,patientunitstayid,diagnosisoffset,icd9code,diagnosisstring,diagnosispriority'
            THEN 'header'
        WHEN NOT well_formed THEN 'malformed'
        WHEN field[1] IS NULL OR NOT regexp_full_match(field[1], '-?[0-9]+') OR try_cast(field[1] AS BIGINT) IS NULL
            OR NOT regexp_full_match(field[2], '-?[0-9]+') OR try_cast(coalesce(field[2], '0') AS BIGINT) IS NULL
            OR NOT regexp_full_match(field[3], '-?[0-9]+') OR try_cast(coalesce(field[3], '0') AS INT) IS NULL
            THEN 'bad_number'
        END AS problem
    FROM line),
typed AS (
    SELECT lineid, problem, good[1]::BIGINT AS diagnosisid, good[2]::BIGINT AS patientunitstayid,
        good[3]::INT AS diagnosisoffset, good[4] AS icd9code, good[5] AS diagnosisstring, good[6] AS diagnosispriority
    FROM (SELECT *, if(problem IS NULL, field, NULL) AS good FROM checked))
SELECT lineid,
    coalesce(problem, if(lineid > min(lineid) OVER (PARTITION BY diagnosisid), 'repeat', 'loaded')) AS status,
    * EXCLUDE (lineid, problem)
FROM typed
"""
