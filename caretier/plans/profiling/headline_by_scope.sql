-- The headline figures of all the data, and of the hundredth of persons that hash first.
-- uses: member_features
WITH sampled AS (
    SELECT person_id FROM person
    QUALIFY row_number() OVER (ORDER BY md5(person_id::VARCHAR), person_id)
        <= ceil(count(*) OVER () / 100)
),
totals (scope, deaths, condition_rows) AS (
    SELECT 'full', (SELECT count(*) FROM death), (SELECT count(*) FROM condition_occurrence)
    UNION ALL
    SELECT 'sample', (SELECT count(*) FROM death JOIN sampled USING (person_id)),
           (SELECT count(*) FROM condition_occurrence JOIN sampled USING (person_id))
),
members AS (
    SELECT 'full' AS scope, * FROM member_features
    UNION ALL
    SELECT 'sample', * FROM member_features JOIN sampled USING (person_id)
),
figures AS (
    SELECT scope, count(person_id)::DOUBLE AS persons,
           100 * deaths / nullif(count(person_id), 0) AS mortality_pct,
           avg(total_visits) AS visits_mean, median(total_visits) AS visits_median,
           condition_rows / nullif(count(person_id), 0) AS condition_rows_per_person,
           100 * avg(diabetes) AS diabetes_pct, 100 * avg(chf) AS chf_pct,
           100 * avg(copd) AS copd_pct, 100 * avg(stroke) AS stroke_pct,
           100 * avg(cancer) AS cancer_pct,
           100 * avg(greatest(diabetes, chf, copd, stroke, cancer)) AS any_chronic_pct
    FROM totals LEFT JOIN members USING (scope)
    GROUP BY scope, deaths, condition_rows
)
FROM figures UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (scope))))
