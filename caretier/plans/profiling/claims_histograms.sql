-- uses: dated_deaths, dated_periods
WITH measures (feature, bins, value) AS (
    SELECT 'covered_days', 30, sum(last_day - first_day)::BIGINT FROM dated_periods
    GROUP BY person_id
    UNION ALL
    SELECT 'procedures', 40, count(procedure_occurrence_id)
    FROM person LEFT JOIN procedure_occurrence USING (person_id)
    GROUP BY person_id
    UNION ALL
    SELECT 'age_at_death', 15, age FROM dated_deaths WHERE age IS NOT NULL
),
ranges AS (
    SELECT feature, unnest(generate_series(1, bins))::INT AS bin_number,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measures
    GROUP BY feature, bins
)
SELECT feature, bin_number, lo + (bin_number - 1) * (hi - lo) / bins AS lower_edge,
       lo + bin_number * (hi - lo) / bins AS upper_edge,
       count(*) FILTER (
           (value - lo) * bins >= (bin_number - 1) * (hi - lo)
           AND ((value - lo) * bins < bin_number * (hi - lo) OR bin_number = bins)
       ) AS members
FROM ranges JOIN measures USING (feature)
GROUP BY ALL
