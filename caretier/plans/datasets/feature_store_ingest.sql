-- uses: training_table
SELECT * REPLACE (person_id::VARCHAR AS person_id, coalesce(race, 0) AS race),
       1700000000::DOUBLE AS event_time
FROM training_table
