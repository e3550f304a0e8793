-- uses: headline_by_scope
SELECT metric, max(metric_value) FILTER (scope = 'sample') AS sample_value,
       max(metric_value) FILTER (scope = 'full') AS full_value
FROM headline_by_scope
GROUP BY ALL
