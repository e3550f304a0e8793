-- Every readable date text in the claims, with the day that it names.
WITH texts (text) AS (
    SELECT unnest([observation_period_start_date, observation_period_end_date])
    FROM observation_period
    UNION SELECT unnest([visit_start_date, visit_end_date]) FROM visit_occurrence
    UNION SELECT unnest([condition_start_date, condition_end_date]) FROM condition_occurrence
    UNION SELECT unnest([drug_exposure_start_date, drug_exposure_end_date]) FROM drug_exposure
    UNION SELECT unnest([drug_era_start_date, drug_era_end_date]) FROM drug_era
    UNION SELECT procedure_date FROM procedure_occurrence
    UNION SELECT death_date FROM death
)
SELECT text, try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE AS day
FROM texts
WHERE regexp_full_match(replace(text, '-', ''), '[0-9]{8}') AND day >= DATE '0001-01-01'
