-- uses: judged_scores
WITH scores AS (
    SELECT run_name, split, true_risk, unnest(['Low', 'Medium', 'High']) AS risk_class,
           unnest([proba_low, proba_medium, proba_high]) AS score
    FROM judged_scores
),
ranked AS (
    SELECT *, (rank() OVER curve + count(*) OVER curve) / 2 AS mean_rank
    FROM scores
    WINDOW curve AS (PARTITION BY run_name, split, risk_class ORDER BY score)
),
areas AS (
    SELECT run_name, split, risk_class, count(*) FILTER (true_risk = risk_class) AS positives,
           count(*) - positives AS negatives,
           (sum(mean_rank) FILTER (true_risk = risk_class) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked
    GROUP BY run_name, split, risk_class
)
SELECT *, if(count(auc) OVER whole = 3, avg(auc) OVER whole, NULL) AS mean_auc
FROM areas
WINDOW whole AS (PARTITION BY run_name, split)
