-- uses: judged_scores
WITH tested AS (SELECT * FROM judged_scores WHERE split = 'test'),
grid AS (
    SELECT *, unnest(['Low', 'Medium', 'High']) AS predicted_risk
    FROM (SELECT DISTINCT run_name, unnest(['Low', 'Medium', 'High']) AS true_risk FROM tested)
)
SELECT run_name, true_risk, predicted_risk, count(person_id) AS members
FROM grid LEFT JOIN tested USING (run_name, true_risk, predicted_risk)
GROUP BY ALL
