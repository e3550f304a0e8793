-- uses: claim_dates
WITH cells (table_name, column_name, text) AS (
    SELECT 'observation_period',
           unnest(['observation_period_start_date', 'observation_period_end_date']),
           unnest([observation_period_start_date, observation_period_end_date])
    FROM observation_period
    UNION ALL
    SELECT 'visit_occurrence', unnest(['visit_start_date', 'visit_end_date']),
           unnest([visit_start_date, visit_end_date])
    FROM visit_occurrence
    UNION ALL
    SELECT 'condition_occurrence', unnest(['condition_start_date', 'condition_end_date']),
           unnest([condition_start_date, condition_end_date])
    FROM condition_occurrence
    UNION ALL
    SELECT 'drug_exposure', unnest(['drug_exposure_start_date', 'drug_exposure_end_date']),
           unnest([drug_exposure_start_date, drug_exposure_end_date])
    FROM drug_exposure
    UNION ALL
    SELECT 'drug_era', unnest(['drug_era_start_date', 'drug_era_end_date']),
           unnest([drug_era_start_date, drug_era_end_date])
    FROM drug_era
    UNION ALL
    SELECT 'procedure_occurrence', 'procedure_date', procedure_date FROM procedure_occurrence
    UNION ALL
    SELECT 'death', 'death_date', death_date FROM death
)
SELECT table_name, column_name,
       CASE WHEN cells.text IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable'
            ELSE strftime(day, '%Y') END AS date_group,
       count(*) AS row_count, count(*) FILTER (cells.text NOT LIKE '%-%') AS dashless_rows,
       min(day) AS first_date, max(day) AS last_date
FROM cells LEFT JOIN claim_dates USING (text)
GROUP BY ALL
