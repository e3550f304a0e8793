-- uses: training_table
SELECT risk_class, count(*) AS members, avg(chf) AS chf_rate, avg(diabetes) AS diabetes_rate,
       avg(total_visits) AS mean_visits
FROM training_table
GROUP BY ALL
