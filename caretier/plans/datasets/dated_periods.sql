-- Observation periods that have a member and both dates.
-- uses: claim_dates
SELECT person_id, opens.day AS first_day, closes.day AS last_day
FROM observation_period
JOIN claim_dates AS opens ON opens.text = observation_period_start_date
JOIN claim_dates AS closes ON closes.text = observation_period_end_date
WHERE person_id IS NOT NULL
