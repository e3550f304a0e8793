-- uses: headline_values
SELECT person_id, feature, risk_class, feature_value,
       (feature_value - overall_mean) / overall_std AS z_score,
       avg(z_score) FILTER (risk_class = 'Low') OVER (PARTITION BY feature) AS low_z,
       avg(z_score) FILTER (risk_class = 'Medium') OVER (PARTITION BY feature) AS medium_z,
       avg(z_score) FILTER (risk_class = 'High') OVER (PARTITION BY feature) AS high_z
FROM headline_values
