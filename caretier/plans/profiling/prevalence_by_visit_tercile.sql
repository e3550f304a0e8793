-- uses: member_values, value_terciles
SELECT ['Low visits', 'Mid visits', 'High visits'][third] AS tercile, feature AS flag,
       count(*) AS members, sum(value)::BIGINT AS flagged, 100 * avg(value) AS prevalence_pct
FROM value_terciles JOIN member_values USING (person_id)
WHERE measure = 'visits'
  AND feature IN ('diabetes', 'chf', 'copd', 'stroke', 'cancer', 'renal_disease')
GROUP BY ALL
