-- uses: encoded_cells, training_table
SELECT person_id, split, list_position(['Low', 'Medium', 'High'], risk_class) - 1 AS label_index,
       list(value ORDER BY feature_position) AS features
FROM encoded_cells JOIN training_table USING (person_id, split)
GROUP BY ALL
