-- uses: member_features
WITH categories AS (
    SELECT age_band, gender, state,
           CASE race WHEN 1 THEN 'White' WHEN 2 THEN 'Black' WHEN 3 THEN 'Other' WHEN 4 THEN 'Asian'
                WHEN 5 THEN 'Hispanic' WHEN 6 THEN 'Native American' ELSE race::VARCHAR END AS race
    FROM member_features
)
SELECT dimension, category, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS member_share
FROM (UNPIVOT categories ON COLUMNS(*) INTO NAME dimension VALUE category)
GROUP BY dimension, category
