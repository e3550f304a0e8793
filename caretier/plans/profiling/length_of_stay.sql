-- uses: claim_dates
WITH lengths AS (
    SELECT (closes.day - opens.day)::INT AS days
    FROM visit_occurrence
    LEFT JOIN claim_dates AS opens ON opens.text = visit_start_date
    LEFT JOIN claim_dates AS closes ON closes.text = visit_end_date
    WHERE visit_concept_id = 9201
)
SELECT least(days, 30) AS los_days, count(*) AS stays,
       (SELECT count(*) FROM lengths) AS total_stays,
       (SELECT count(*) FROM lengths) / nullif((SELECT count(*) FROM person), 0)
           AS stays_per_member,
       (SELECT avg(days) FROM lengths) AS mean_days,
       (SELECT median(days) FROM lengths) AS median_days,
       (SELECT max(days) FROM lengths) AS max_days
FROM lengths
WHERE days IS NOT NULL
GROUP BY los_days
