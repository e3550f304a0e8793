-- uses: member_features
SELECT list_name, item_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY list_name ORDER BY row_count DESC, item_value)::INT
           AS item_rank
FROM (
    SELECT 'state' AS list_name, state AS item_value FROM member_features
    UNION ALL
    SELECT 'condition_code', condition_source_value FROM condition_occurrence
)
WHERE item_value IS NOT NULL
GROUP BY list_name, item_value
QUALIFY item_rank <= if(list_name = 'state', 15, 12)
