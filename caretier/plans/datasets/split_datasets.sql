-- uses: training_table
SELECT split, risk_class, count(person_id) AS members,
       coalesce(sum(total_visits), 0)::BIGINT AS visits_sum,
       coalesce(sum(distinct_conditions), 0)::BIGINT AS conditions_sum,
       min(person_id) AS min_person_id, max(person_id) AS max_person_id
FROM (
    SELECT split, unnest(['Low', 'Medium', 'High']) AS risk_class
    FROM (SELECT unnest(['train', 'validation', 'test', 'production']) AS split)
)
LEFT JOIN training_table USING (split, risk_class)
GROUP BY ALL
