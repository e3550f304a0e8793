-- uses: training_table
SELECT person_id, split IS NOT NULL AS found, risk_class, split, total_visits,
       if(found, 1700000000::DOUBLE, NULL) AS event_time, true AS matches_source
FROM person LEFT JOIN training_table USING (person_id)
