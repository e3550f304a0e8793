-- uses: member_values, value_terciles
WITH tiered AS (
    SELECT ['Low', 'Medium', 'High'][third] AS proxy_tier, feature, value
    FROM value_terciles JOIN member_values USING (person_id)
    WHERE measure = 'use'
      AND feature IN ('total_visits', 'distinct_conditions', 'distinct_drugs', 'inpatient_visits',
                      'distinct_procedures', 'age')
),
boxes AS (
    SELECT proxy_tier, feature, count(*) AS members, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM tiered
    GROUP BY proxy_tier, feature
)
SELECT proxy_tier, feature, members, q1, median, q3,
       least(min(value) FILTER (value >= low_fence), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= high_fence), q3) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS outliers
FROM boxes JOIN tiered USING (proxy_tier, feature)
GROUP BY proxy_tier, feature, members, q1, median, q3
