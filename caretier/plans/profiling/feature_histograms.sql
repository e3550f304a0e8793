-- uses: member_values
WITH ranges AS (
    SELECT feature, if(feature = 'age', 30, 50) AS bins,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM member_values
    WHERE feature NOT IN ('diabetes', 'chf', 'copd', 'stroke', 'cancer', 'renal_disease')
    GROUP BY feature
)
SELECT feature, bin_number, lo + (bin_number - 1) * (hi - lo) / bins AS lower_edge,
       lo + bin_number * (hi - lo) / bins AS upper_edge,
       count(*) FILTER (
           (value - lo) * bins >= (bin_number - 1) * (hi - lo)
           AND ((value - lo) * bins < bin_number * (hi - lo) OR bin_number = bins)
       ) AS members
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_number FROM ranges)
JOIN member_values USING (feature)
GROUP BY ALL
