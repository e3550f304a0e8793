-- uses: member_features
SELECT age_band, band_order, count(person_id) AS members, avg(total_visits) AS mean_total_visits,
       avg(inpatient_visits) AS mean_inpatient, avg(distinct_conditions) AS mean_distinct_conditions
FROM (VALUES ('<65', 1), ('65-74', 2), ('75-84', 3), ('85+', 4)) AS bands (age_band, band_order)
LEFT JOIN member_features USING (age_band)
GROUP BY ALL
