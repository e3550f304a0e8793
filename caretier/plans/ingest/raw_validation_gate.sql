-- uses: table_inventory
WITH surplus (table_name, key, observed) AS (
    SELECT 'person', 'person_id', count(*) - count(DISTINCT person_id) FROM person
    UNION ALL SELECT 'member_location', 'location_id', count(*) - count(DISTINCT location_id)
              FROM member_location
    UNION ALL SELECT 'observation_period', 'observation_period_id',
                     count(*) - count(DISTINCT observation_period_id) FROM observation_period
    UNION ALL SELECT 'visit_occurrence', 'visit_occurrence_id',
                     count(*) - count(DISTINCT visit_occurrence_id) FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', 'condition_occurrence_id',
                     count(*) - count(DISTINCT condition_occurrence_id) FROM condition_occurrence
    UNION ALL SELECT 'drug_exposure', 'drug_exposure_id',
                     count(*) - count(DISTINCT drug_exposure_id) FROM drug_exposure
    UNION ALL SELECT 'drug_era', 'drug_era_id', count(*) - count(DISTINCT drug_era_id) FROM drug_era
    UNION ALL SELECT 'procedure_occurrence', 'procedure_occurrence_id',
                     count(*) - count(DISTINCT procedure_occurrence_id) FROM procedure_occurrence
),
facts (table_name, person_id) AS (
    SELECT 'visit_occurrence', person_id FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', person_id FROM condition_occurrence
    UNION ALL SELECT 'drug_exposure', person_id FROM drug_exposure
    UNION ALL SELECT 'observation_period', person_id FROM observation_period
),
orphans AS (
    SELECT table_name,
           (SELECT count(*) FROM facts ANTI JOIN person USING (person_id)
            WHERE facts.table_name = table_inventory.table_name) AS observed
    FROM table_inventory
    WHERE table_name IN
        ('visit_occurrence', 'condition_occurrence', 'drug_exposure', 'observation_period')
)
SELECT 'row_count>0' AS check_name, table_name, row_count AS observed, row_count > 0 AS passed,
       row_count || ' rows' AS detail
FROM table_inventory
UNION ALL
SELECT 'expected_row_count', table_name, row_count, row_count BETWEEN expected_min AND expected_max,
       row_count || ' rows, expected ' || expected_min || '-' || expected_max
FROM table_inventory
WHERE expected_min IS NOT NULL
UNION ALL
SELECT 'primary_key_unique', table_name, observed, observed = 0,
       observed || ' rows repeat a ' || key
FROM surplus
UNION ALL
SELECT 'person_id_referential_integrity', table_name, observed, observed = 0,
       observed || ' rows have no known person'
FROM orphans
