-- The features of every person twice: over claims of all dates, and over those of 2008 only.
-- uses: claim_dates, dated_periods
WITH facts AS (
    SELECT person_id, 'visit' AS kind, visit_start_date AS text, visit_concept_id, care_site_id
    FROM visit_occurrence
    UNION ALL BY NAME
    SELECT person_id, condition_start_date AS text, condition_source_value,
           try_cast(regexp_extract(condition_source_value, '^[ \t\n\v\f\r]*([0-9]{3})', 1) AS INT)
               AS category
    FROM condition_occurrence
    UNION ALL BY NAME
    SELECT person_id, 'exposure' AS kind, drug_exposure_start_date AS text, drug_concept_id
    FROM drug_exposure
    UNION ALL BY NAME
    SELECT person_id, 'era' AS kind, drug_era_start_date AS text FROM drug_era
    UNION ALL BY NAME
    SELECT person_id, procedure_date AS text, procedure_source_value FROM procedure_occurrence
),
scoped AS (
    SELECT 'all' AS scope, * FROM facts
    UNION ALL BY NAME
    SELECT 'history' AS scope, * FROM facts
    WHERE text IN (SELECT text FROM claim_dates WHERE year(day) = 2008)
    UNION ALL BY NAME
    SELECT 'all' AS scope, person_id, last_day - first_day AS days FROM dated_periods
    UNION ALL BY NAME
    SELECT 'history' AS scope, person_id,
           least(last_day, DATE '2008-12-31') - greatest(first_day, DATE '2008-01-01') AS days
    FROM dated_periods
),
people AS (
    SELECT unnest(['all', 'history']) AS scope, person_id, 2008 - year_of_birth AS age,
           CASE WHEN age < 65 THEN '<65' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84'
                ELSE '85+' END AS age_band,
           CASE gender_concept_id WHEN 8507 THEN 'Male' WHEN 8532 THEN 'Female'
                ELSE 'Unknown' END AS gender,
           race_source_value AS race, ethnicity_source_value AS ethnicity,
           coalesce(state, 'Missing') AS state
    FROM person LEFT JOIN member_location USING (location_id)
)
SELECT people.*,
       count(*) FILTER (visit_concept_id = 9201) AS inpatient_visits,
       count(*) FILTER (visit_concept_id = 9202) AS outpatient_visits,
       count(*) FILTER (visit_concept_id = 9203) AS er_visits,
       count(*) FILTER (kind = 'visit') AS total_visits,
       count(DISTINCT care_site_id) AS distinct_care_sites,
       sum(round(greatest(days, 0) / 30.4375))::BIGINT AS observation_months,
       least(count(*) FILTER (category = 250), 1) AS diabetes,
       least(count(*) FILTER (category = 428), 1) AS chf,
       least(count(*) FILTER (category BETWEEN 491 AND 496), 1) AS copd,
       least(count(*) FILTER (category BETWEEN 430 AND 438), 1) AS stroke,
       least(count(*) FILTER (category BETWEEN 140 AND 209), 1) AS cancer,
       least(count(*) FILTER (category BETWEEN 580 AND 589), 1) AS renal_disease,
       count(*) FILTER (kind = 'exposure') AS drug_exposures,
       count(DISTINCT drug_concept_id) AS distinct_drugs,
       count(*) FILTER (kind = 'era') AS drug_eras,
       count(DISTINCT condition_source_value) AS distinct_conditions,
       count(DISTINCT procedure_source_value) AS distinct_procedures
FROM people LEFT JOIN scoped USING (scope, person_id)
GROUP BY ALL
