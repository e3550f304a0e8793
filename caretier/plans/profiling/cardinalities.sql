SELECT 'person' AS table_name, 'location_id' AS column_name, count(*) AS row_count,
       count(location_id) AS non_null_rows, count(DISTINCT location_id) AS distinct_count
FROM person
UNION ALL
SELECT 'visit_occurrence', 'care_site_id', count(*), count(care_site_id),
       count(DISTINCT care_site_id)
FROM visit_occurrence
UNION ALL
SELECT 'condition_occurrence', 'condition_source_value', count(*), count(condition_source_value),
       count(DISTINCT condition_source_value)
FROM condition_occurrence
UNION ALL
SELECT 'condition_occurrence', 'person_id', count(*), count(person_id), count(DISTINCT person_id)
FROM condition_occurrence
UNION ALL
SELECT 'drug_exposure', 'drug_concept_id', count(*), count(drug_concept_id),
       count(DISTINCT drug_concept_id)
FROM drug_exposure
UNION ALL
SELECT 'drug_era', 'drug_concept_id', count(*), count(drug_concept_id),
       count(DISTINCT drug_concept_id)
FROM drug_era
