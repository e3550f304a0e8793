-- uses: judged_scores, training_table
SELECT run_name, count(*) AS scored_members,
       (SELECT count(*) FROM training_table WHERE split = 'production') - count(*)
           AS unscored_members,
       avg((predicted_risk = true_risk)::INT) AS agreement,
       avg((predicted_risk = 'Low')::INT) AS share_low,
       avg((predicted_risk = 'Medium')::INT) AS share_medium,
       avg((predicted_risk = 'High')::INT) AS share_high
FROM judged_scores
WHERE split = 'production'
GROUP BY run_name
