-- uses: member_values, numeric_inputs
WITH found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM member_values AS a JOIN member_values AS b USING (person_id)
    GROUP BY ALL
)
SELECT feature_a, feature_b, correlation
FROM (
    SELECT feature AS feature_a, unnest((SELECT list(feature) FROM numeric_inputs)) AS feature_b
    FROM numeric_inputs
)
LEFT JOIN found USING (feature_a, feature_b)
