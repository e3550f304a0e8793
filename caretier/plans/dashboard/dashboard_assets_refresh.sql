-- uses: headline_values
SELECT risk_class, feature, count(*) AS members, max(overall_mean) AS overall_mean,
       max(overall_std) AS overall_std, avg(feature_value) AS class_mean,
       avg((feature_value - overall_mean) / overall_std) AS z_score
FROM headline_values
GROUP BY risk_class, feature
