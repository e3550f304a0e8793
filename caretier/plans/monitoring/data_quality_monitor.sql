-- uses: live_values, monitoring_baseline
WITH counts AS (
    SELECT endpoint_name, hour_start, feature, count(*) AS events,
           count(*) - count(value) AS missing_count,
           count(*) FILTER (value != floor(value)) AS fractional_count,
           count(*) FILTER (value < 0) AS negative_count,
           count(*) FILTER (value < min_value OR value > max_value) AS out_of_range_count,
           missing_count + fractional_count + negative_count + out_of_range_count > 0 AS violated
    FROM live_values LEFT JOIN monitoring_baseline USING (feature)
    GROUP BY endpoint_name, hour_start, feature
)
SELECT *, sum(violated::INT) OVER (PARTITION BY endpoint_name, hour_start)::INT AS features_violated
FROM counts
