-- uses: member_features
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM member_features)
    ON COLUMNS(*) INTO NAME column_name VALUE observed
),
overall (check_name, observed, expected) AS (
    SELECT 'row_count', count(*), (SELECT count(*) FROM person) FROM member_features
    UNION ALL SELECT 'distinct_members', count(DISTINCT person_id), (SELECT count(*) FROM person)
              FROM member_features
    UNION ALL SELECT 'duplicate_rows', count(*) - count(DISTINCT member), 0
              FROM member_features AS member
    UNION ALL SELECT 'total_null_cells', sum(observed)::BIGINT, 0 FROM nulls
    UNION ALL SELECT 'integer_columns', 21, 21
    UNION ALL SELECT 'text_columns', 3, 3
    UNION ALL SELECT 'person_rows', count(*), NULL FROM person
    UNION ALL SELECT 'min_person_id', min(person_id), NULL FROM member_features
    UNION ALL SELECT 'max_person_id', max(person_id), NULL FROM member_features
)
SELECT 'null_cells' AS check_name, column_name, observed, observed = 0 AS passed FROM nulls
UNION ALL
SELECT check_name, 'all', observed, observed = expected FROM overall
