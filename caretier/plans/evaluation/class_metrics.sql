-- uses: judged_scores
WITH counts AS (
    SELECT run_name, split, risk_class, count(*) FILTER (true_risk = risk_class) AS support,
           count(*) FILTER (predicted_risk = risk_class) AS predicted,
           count(*) FILTER (true_risk = risk_class AND predicted_risk = risk_class) AS hits
    FROM (SELECT *, unnest(['Low', 'Medium', 'High']) AS risk_class FROM judged_scores)
    WHERE split IN ('validation', 'test')
    GROUP BY ALL
),
ratios AS (
    SELECT *, hits / greatest(predicted, 1) AS class_precision,
           hits / greatest(support, 1) AS class_recall,
           2 * hits / greatest(predicted + support, 1) AS class_f1,
           avg(class_f1) OVER whole AS macro_f1,
           sum(hits) OVER whole / sum(support) OVER whole AS accuracy
    FROM counts
    WINDOW whole AS (PARTITION BY run_name, split)
)
SELECT run_name, split, risk_class, support, predicted, hits,
       round_even(round(1e4 * COLUMNS('^class_.*|macro_f1|accuracy'), 8), 0) / 1e4 AS '\0'
FROM ratios
