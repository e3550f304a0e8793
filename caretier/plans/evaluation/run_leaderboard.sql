-- uses: class_metrics, roc_auc_ovr
WITH cards AS (
    SELECT run_name, split, positives + negatives AS members, macro_f1, class_recall, mean_auc
    FROM class_metrics JOIN roc_auc_ovr USING (run_name, split, risk_class)
    WHERE risk_class = 'High'
)
SELECT val.run_name, val.members AS n_validation, coalesce(test.members, 0) AS n_test,
       val.macro_f1 AS val_macro_f1, val.class_recall AS val_high_recall,
       test.macro_f1 AS test_macro_f1, test.class_recall AS test_high_recall,
       round_even(round(1e4 * test.mean_auc, 8), 0) / 1e4 AS test_roc_auc,
       row_number() OVER (ORDER BY val.macro_f1 DESC, val.run_name)::INT AS run_rank
FROM cards AS val
LEFT JOIN cards AS test ON test.run_name = val.run_name AND test.split = 'test'
WHERE val.split = 'validation'
