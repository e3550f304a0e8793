-- uses: claim_dates, dated_periods
WITH facts AS (
    SELECT person_id,
           person_id IN (SELECT person_id FROM person) AS in_person,
           person_id IN (SELECT person_id FROM dated_periods
                         WHERE first_day <= DATE '2008-12-31' AND last_day >= DATE '2009-01-01')
               AS eligible,
           person_id IN (SELECT person_id FROM death JOIN claim_dates ON text = death_date
                         WHERE day <= DATE '2010-12-31') AS died
    FROM (SELECT person_id FROM person UNION SELECT person_id FROM observation_period)
    WHERE person_id IS NOT NULL
)
SELECT person_id, in_person, eligible, eligible AND died AS censored,
       eligible AND NOT died AS in_cohort
FROM facts
