-- uses: encoded_cells, live_values
WITH train AS (
    SELECT DISTINCT feature, value AS point,
           count(*) OVER (PARTITION BY feature ORDER BY value) AS at_or_below,
           count(*) OVER (PARTITION BY feature) AS train_rows
    FROM encoded_cells
    WHERE split = 'train'
),
gaps AS (
    SELECT endpoint_name, hour_start, feature, train_rows, count(*) AS value_count,
           abs(count(*) FILTER (value <= point) * train_rows - at_or_below * count(*)) AS gap
    FROM live_values JOIN train USING (feature)
    WHERE value IS NOT NULL
    GROUP BY endpoint_name, hour_start, feature, point, at_or_below, train_rows
)
SELECT endpoint_name, hour_start, feature, value_count,
       max(gap) / (value_count * train_rows) AS max_cdf_gap,
       10 * max(gap) > value_count * train_rows AS drifted
FROM gaps
GROUP BY endpoint_name, hour_start, feature, value_count, train_rows
