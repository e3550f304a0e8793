SELECT care_site_id, row_number() OVER busiest::INT AS site_rank, count(*) AS visits,
       count(*) / (SELECT count(*) FROM visit_occurrence) AS visit_share,
       sum(count(*)) OVER busiest / (SELECT count(*) FROM visit_occurrence) AS cumulative_share,
       count(*) OVER () AS distinct_sites
FROM visit_occurrence
WHERE care_site_id IS NOT NULL
GROUP BY care_site_id
WINDOW busiest AS (ORDER BY count(*) DESC, care_site_id)
QUALIFY site_rank <= 15
