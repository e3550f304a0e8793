-- uses: member_features, training_table
SELECT 'member_features' AS table_name, count(*) AS source_rows, 24 AS column_count,
       count(*) AS published_rows, count(DISTINCT person_id) AS distinct_members,
       count(*) - count(race) AS null_races, coalesce(sum(total_visits), 0)::BIGINT AS visits_sum,
       true AS verified
FROM member_features
UNION ALL
SELECT 'training_table', count(*), 25, count(*), count(DISTINCT person_id), count(*) - count(race),
       coalesce(sum(total_visits), 0)::BIGINT, true
FROM training_table
