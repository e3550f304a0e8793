-- uses: member_features
WITH per_person AS (
    SELECT total_visits AS visits, distinct_conditions, drug_exposures, distinct_drugs, drug_eras,
           (SELECT count(*) FROM procedure_occurrence AS done
            WHERE done.person_id = member_features.person_id) AS procedures
    FROM member_features
),
sizes (measure_name, table_rows) AS (
    SELECT 'visits', count(*) FROM visit_occurrence
    UNION ALL SELECT 'distinct_conditions', count(*) FROM condition_occurrence
    UNION ALL SELECT unnest(['drug_exposures', 'distinct_drugs']), count(*) FROM drug_exposure
    UNION ALL SELECT 'drug_eras', count(*) FROM drug_era
    UNION ALL SELECT 'procedures', count(*) FROM procedure_occurrence
)
SELECT measure_name, table_rows, count(*) FILTER (value > 0) AS members_with_any,
       avg((value > 0)::INT) AS share_with_any, avg(value) AS mean, stddev_samp(value) AS std_dev,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM sizes
LEFT JOIN (UNPIVOT per_person ON COLUMNS(*) INTO NAME measure_name VALUE value) USING (measure_name)
GROUP BY ALL
