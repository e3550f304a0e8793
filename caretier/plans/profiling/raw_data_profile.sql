-- uses: headline_by_scope
SELECT metric, metric_value FROM headline_by_scope WHERE scope = 'full'
