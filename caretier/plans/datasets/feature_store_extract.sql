-- uses: training_table
SELECT coalesce(split, 'all') AS split, coalesce(risk_class, 'all') AS risk_class,
       count(*) AS records
FROM training_table
GROUP BY GROUPING SETS ((training_table.split, training_table.risk_class), ())
