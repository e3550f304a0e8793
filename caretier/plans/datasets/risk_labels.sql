-- uses: claim_dates, cohort_eligibility
WITH visits AS (
    SELECT person_id, count(*) AS visits, count(*) FILTER (visit_concept_id = 9201) AS stays
    FROM visit_occurrence JOIN claim_dates ON text = visit_start_date
    WHERE year(day) IN (2009, 2010)
    GROUP BY ALL
),
eras AS (
    SELECT person_id, count(*) AS eras
    FROM drug_era JOIN claim_dates ON text = drug_era_start_date
    WHERE year(day) IN (2009, 2010)
    GROUP BY ALL
),
scored AS (
    SELECT person_id, coalesce(visits, 0) AS outcome_visits,
           coalesce(stays, 0) AS outcome_inpatient, coalesce(eras, 0) AS outcome_eras,
           coalesce(visits + 3 * stays + outcome_eras, 0) AS score
    FROM cohort_eligibility LEFT JOIN visits USING (person_id) LEFT JOIN eras USING (person_id)
    WHERE in_cohort
),
ranked AS (
    SELECT *, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mean_rank,
           count(*) OVER () AS size
    FROM scored
)
SELECT * EXCLUDE (mean_rank, size), mean_rank / size AS rank_pct,
       CASE WHEN 3 * mean_rank <= size THEN 'Low' WHEN 3 * mean_rank <= 2 * size THEN 'Medium'
            ELSE 'High' END AS risk_class
FROM ranked
