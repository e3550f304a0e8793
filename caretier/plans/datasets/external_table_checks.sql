-- uses: training_table
SELECT 'member_count' AS query_name, 'all' AS group_value, 'all' AS risk_class,
       unnest(['n', 'distinct_members']) AS metric,
       unnest([count(*), count(DISTINCT person_id)])::DOUBLE AS metric_value
FROM training_table
UNION ALL
SELECT 'class_counts', split, risk_class, 'n', count(*) FROM training_table GROUP BY ALL
UNION ALL
SELECT 'age_band_x_class', age_band, risk_class, 'n', count(*) FROM training_table GROUP BY ALL
UNION ALL
SELECT 'high_risk_chronic', 'all', risk_class, unnest(['chf_rate', 'diabetes_rate', 'mean_visits']),
       unnest([avg(chf), avg(diabetes), avg(total_visits)])
FROM training_table
GROUP BY risk_class
