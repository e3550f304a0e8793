-- Edges are kept as whole numbers, in units of 1/20,000, so that all comparisons are exact.
-- uses: training_table
WITH extremes AS (
    SELECT min(total_visits) AS lo, max(total_visits) AS hi,
           if(lo = hi, greatest(abs(lo), 1), 0) AS margin
    FROM training_table
    HAVING count(*) > 0
),
edges AS (
    SELECT k, 20 * (1000 * lo - margin) + k * (1000 * (hi - lo) + 2 * margin)
                  - if(k = 0, 20 * (hi - lo), 0) AS edge
    FROM (SELECT *, unnest(generate_series(0, 20)) AS k FROM extremes)
)
SELECT high.k::INT AS bin_number, low.edge / 20000 AS lower_edge, high.edge / 20000 AS upper_edge,
       trunc(lower_edge)::BIGINT || '–' || trunc(upper_edge)::BIGINT AS bin_label,
       (SELECT count(*) FROM training_table
        WHERE 20000 * total_visits > low.edge AND 20000 * total_visits <= high.edge) AS members
FROM edges AS low JOIN edges AS high ON high.k = low.k + 1
