-- uses: member_values
SELECT feature, count(*) AS members, avg(value) AS mean, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value, avg((value = 0)::INT) AS zero_share
FROM member_values
GROUP BY ALL
