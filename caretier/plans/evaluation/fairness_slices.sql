-- uses: judged_scores
SELECT run_name, split, slice_name, slice_value, true_risk AS risk_class, count(*) AS members,
       count(*) FILTER (predicted_risk = true_risk) AS hits,
       round_even(1000 * hits / members, 0) / 1000 AS class_recall
FROM (
    UNPIVOT (SELECT * REPLACE (race::VARCHAR AS race) FROM judged_scores)
    ON gender, race, age_band INTO NAME slice_name VALUE slice_value
)
GROUP BY run_name, split, slice_name, slice_value, true_risk
HAVING members >= 30
