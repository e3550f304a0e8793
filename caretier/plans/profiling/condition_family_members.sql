WITH families AS (
    SELECT unnest([name, 'any_chronic']) AS family, lowest, highest
    FROM (VALUES ('diabetes', 250, 250), ('chf', 428, 428), ('copd', 491, 496),
                 ('stroke', 430, 438), ('cancer', 140, 209)) AS ranges (name, lowest, highest)
),
lines AS (
    SELECT person_id, condition_source_value AS code,
           try_cast(regexp_extract(code, '^[ \t\n\v\f\r]*([0-9]{3})', 1) AS INT) AS category
    FROM condition_occurrence
)
SELECT family, count(code) AS row_count, count(DISTINCT code) AS distinct_codes,
       count(DISTINCT person_id) AS members
FROM families LEFT JOIN lines ON category BETWEEN lowest AND highest
GROUP BY ALL
