-- uses: benchmark_baselines, run_leaderboard
WITH candidates AS (
    SELECT run_name, val_macro_f1, val_high_recall, test_macro_f1,
           (SELECT macro_f1 FROM benchmark_baselines WHERE baseline = 'b2_visits_tercile_rule')
               AS baseline_macro_f1,
           val_high_recall >= 0.70 AS qualified
    FROM run_leaderboard
),
judged AS (
    SELECT *,
           qualified
               AND row_number() OVER (ORDER BY qualified DESC, val_macro_f1 DESC, run_name) = 1
               AS is_champion,
           coalesce(test_macro_f1 > baseline_macro_f1, false) AS beats_baseline
    FROM candidates
)
SELECT *, is_champion AND beats_baseline AS accepted FROM judged
