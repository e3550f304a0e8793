-- uses: member_features
WITH counts AS (
    SELECT (diabetes + chf + copd + stroke + cancer + renal_disease)::INT AS flag_count
    FROM member_features
)
SELECT flag_count, count(*) AS members, (SELECT avg(flag_count) FROM counts) AS mean_flags
FROM counts
GROUP BY flag_count
