-- uses: training_table
WITH majority AS (
    SELECT risk_class FROM training_table WHERE split = 'train'
    GROUP BY risk_class
    ORDER BY count(*) DESC, list_position(['Low', 'Medium', 'High'], risk_class)
    LIMIT 1
),
ranked AS (
    SELECT split, risk_class, count(*) OVER () AS size,
           (rank() OVER visits + count(*) OVER visits) / 2 AS mean_rank
    FROM training_table
    WINDOW visits AS (ORDER BY total_visits)
),
predictions AS (
    SELECT risk_class AS truth, unnest(['b1_majority_class', 'b2_visits_tercile_rule']) AS baseline,
           unnest([(FROM majority),
                   CASE WHEN 3 * mean_rank <= size THEN 'Low'
                        WHEN 3 * mean_rank <= 2 * size THEN 'Medium' ELSE 'High' END]) AS guess
    FROM ranked
    WHERE split = 'test' AND EXISTS (FROM majority)
),
classes AS (
    SELECT baseline, tier, count(*) AS size,
           count(*) FILTER (truth = tier AND guess = tier) AS tp,
           count(*) FILTER (truth != tier AND guess = tier) AS fp,
           count(*) FILTER (truth = tier AND guess != tier) AS fn,
           count(*) FILTER (truth != tier AND guess != tier) AS tn,
           (tp * tn + (tp * fp + fn * tn) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
    FROM (SELECT *, unnest(['Low', 'Medium', 'High']) AS tier FROM predictions)
    GROUP BY baseline, tier
)
SELECT baseline, if(baseline = 'b1_majority_class', (FROM majority), NULL) AS predicted_class,
       size AS test_size,
       round_even(round(1e4 * sum(tp) / size, 8), 0) / 1e4 AS accuracy,
       round_even(round(1e4 * avg(2 * tp / greatest(2 * tp + fp + fn, 1)), 8), 0) / 1e4
           AS macro_f1,
       round_even(round(1e4 * max(tp / greatest(tp + fn, 1)) FILTER (tier = 'High'), 8), 0) / 1e4
           AS high_risk_recall,
       round_even(round(1e4 * if(count(auc) = 3, avg(auc), NULL), 8), 0) / 1e4 AS roc_auc_ovr
FROM classes
GROUP BY baseline, size
