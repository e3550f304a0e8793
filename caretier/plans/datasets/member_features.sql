-- uses: features_by_scope
SELECT * EXCLUDE (scope) FROM features_by_scope WHERE scope = 'all'
