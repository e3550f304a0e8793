-- uses: encoded_cells
SELECT feature, feature_position::INT AS feature_position, count(*) AS item_count,
       avg(value) AS mean, stddev_samp(value) AS std_dev, min(value) AS min_value,
       max(value) AS max_value, count(value) / count(*) AS completeness,
       bool_and(value = floor(value)) AS is_integral, bool_and(value >= 0) AS is_non_negative
FROM encoded_cells
WHERE split = 'train'
GROUP BY ALL
