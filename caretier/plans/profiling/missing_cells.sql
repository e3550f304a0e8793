-- Per column of the claims: the table's rows, and those whose cell is null or empty text.
WITH filled AS (
    SELECT 'person' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM person
    UNION ALL BY NAME
    SELECT 'member_location' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM member_location
    UNION ALL BY NAME
    SELECT 'observation_period' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM observation_period
    UNION ALL BY NAME
    SELECT 'visit_occurrence' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM visit_occurrence
    UNION ALL BY NAME
    SELECT 'condition_occurrence' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM condition_occurrence
    UNION ALL BY NAME
    SELECT 'drug_exposure' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM drug_exposure
    UNION ALL BY NAME
    SELECT 'drug_era' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM drug_era
    UNION ALL BY NAME
    SELECT 'procedure_occurrence' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM procedure_occurrence
    UNION ALL BY NAME
    SELECT 'death' AS table_name, count(*) AS row_count,
           count(nullif(COLUMNS(*)::VARCHAR, '')) AS '\0' FROM death
)
SELECT table_name, column_name, row_count, row_count - present AS missing_rows
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE present
)
