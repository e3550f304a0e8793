-- Every labeled event once per risk class, marked as truly in the class and as predicted in it.
-- uses: ground_truth_merge
SELECT *, to_timestamp(floor(epoch(inference_time) / 3600) * 3600) AS hour_start,
       true_risk = risk_class AS truly, predicted_risk = risk_class AS chosen
FROM (SELECT *, unnest(['Low', 'Medium', 'High']) AS risk_class FROM ground_truth_merge)
