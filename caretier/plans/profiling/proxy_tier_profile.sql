-- uses: member_values, value_terciles
SELECT ['Low', 'Medium', 'High'][third] AS proxy_tier, feature, count(*) AS members,
       avg(value) AS mean_value
FROM value_terciles JOIN member_values USING (person_id)
WHERE measure = 'use' AND feature NOT IN ('er_visits', 'drug_eras')
GROUP BY ALL
