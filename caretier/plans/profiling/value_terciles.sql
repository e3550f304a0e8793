-- Each person's third (1 to 3) by total visits and by overall use, where thirds are defined.
-- uses: member_features
WITH measured AS (
    SELECT person_id, unnest(['visits', 'use']) AS measure,
           unnest([total_visits, total_visits + 3 * inpatient_visits + drug_eras]) AS value
    FROM member_features
),
tripled_edges AS (
    SELECT measure,
           [3 * sorted[step // 3 + 1]
                + step % 3 * (sorted[(step + 2) // 3 + 1] - sorted[step // 3 + 1])
            FOR step IN [0, gaps, 2 * gaps, 3 * gaps]] AS edges
    FROM (
        SELECT measure, list(value ORDER BY value) AS sorted, count(*) - 1 AS gaps
        FROM measured
        GROUP BY measure
    )
)
SELECT person_id, measure, 1 + (3 * value > edges[2])::INT + (3 * value > edges[3])::INT AS third
FROM measured JOIN tripled_edges USING (measure)
WHERE list_unique(edges) = 4
