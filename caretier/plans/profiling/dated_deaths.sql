-- Every death row, with its day and the age reached where those are known.
-- uses: claim_dates
SELECT person_id, day, (year(day) - year_of_birth)::INT AS age
FROM death LEFT JOIN claim_dates ON text = death_date LEFT JOIN person USING (person_id)
