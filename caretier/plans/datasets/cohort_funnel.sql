-- uses: cohort_eligibility
SELECT count(*) FILTER (in_person) AS members,
       count(*) FILTER (eligible) AS eligible,
       count(*) FILTER (censored) AS censored,
       count(*) FILTER (in_cohort) AS after_censoring,
       count(*) FILTER (in_cohort AND in_person) AS training_rows
FROM cohort_eligibility
