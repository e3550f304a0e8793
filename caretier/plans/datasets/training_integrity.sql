-- uses: training_table
WITH total AS (SELECT greatest(count(*), 1) AS size FROM training_table),
splits AS (
    SELECT split, percent, count(person_id) AS members
    FROM (VALUES ('train', 40), ('validation', 10), ('test', 10), ('production', 40))
        AS targets (split, percent)
    LEFT JOIN training_table USING (split)
    GROUP BY ALL
),
classes AS (
    SELECT count(*) AS present, coalesce(max(members) - min(members), 0) AS gap
    FROM (SELECT count(*) AS members FROM training_table GROUP BY risk_class)
),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM training_table) ON COLUMNS(*)
)
SELECT 'null_cells' AS check_name, sum(value)::DOUBLE AS observed, sum(value) = 0 AS passed
FROM nulls
UNION ALL
SELECT 'split_' || split, members / (FROM total),
       abs(100 * members - percent * (FROM total)) <= (FROM total)
FROM splits
UNION ALL
SELECT 'class_count', present, present = 3 FROM classes
UNION ALL
SELECT 'class_balance', gap / (FROM total), 50 * gap <= (FROM total) FROM classes
UNION ALL
SELECT 'duplicate_ids', count(*) - count(DISTINCT person_id), count(*) = count(DISTINCT person_id)
FROM training_table
