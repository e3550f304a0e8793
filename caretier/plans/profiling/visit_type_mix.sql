SELECT CASE visit_concept_id WHEN 9201 THEN 'Inpatient' WHEN 9202 THEN 'Outpatient'
            WHEN 9203 THEN 'ER' WHEN 0 THEN 'Unmapped (0)'
            ELSE coalesce(visit_concept_id::VARCHAR, 'Missing') END AS visit_type,
       count(*) AS visits,
       count(*) / (SELECT count(*) FROM visit_occurrence) AS visit_share,
       (SELECT count(*) FILTER (visit_concept_id IN (9201, 9202, 9203)) / count(*)
        FROM visit_occurrence) AS typed_share
FROM visit_occurrence
GROUP BY visit_concept_id
