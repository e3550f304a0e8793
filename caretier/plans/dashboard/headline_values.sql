-- Each member's six headline features, with the overall mean and deviation of each feature.
-- uses: training_table
SELECT person_id, risk_class, feature, feature_value,
       avg(feature_value) OVER (PARTITION BY feature) AS overall_mean,
       coalesce(nullif(stddev_samp(feature_value) OVER (PARTITION BY feature), 0), 1) AS overall_std
FROM (
    UNPIVOT training_table
    ON total_visits, inpatient_visits, drug_eras, observation_months, age, distinct_conditions
    INTO NAME feature VALUE feature_value
)
