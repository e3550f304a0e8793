-- uses: dated_deaths
WITH ages AS (
    SELECT 'age' AS series, 2008 - year_of_birth AS age FROM person
    UNION ALL
    SELECT 'age_at_death', age FROM dated_deaths WHERE age IS NOT NULL
),
grid AS (
    SELECT series, unnest(range(200))::INT AS grid_index, min(age) AS lowest, max(age) AS highest,
           stddev_samp(age) * pow(count(*), -0.2) AS bandwidth
    FROM ages
    GROUP BY series
    HAVING lowest < highest
),
curves AS (
    SELECT series, grid_index, age_value, bandwidth,
           avg(exp(-pow(age_value - age, 2) / (2 * pow(bandwidth, 2))))
               / (bandwidth * sqrt(2 * pi())) AS density
    FROM (SELECT *, lowest + grid_index * (highest - lowest) / 199 AS age_value FROM grid)
    JOIN ages USING (series)
    GROUP BY series, grid_index, age_value, bandwidth
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
