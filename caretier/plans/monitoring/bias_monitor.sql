-- uses: capture_ingest, live_outcomes
SELECT endpoint_name, hour_start, risk_class, count(*) FILTER (male) AS facet_events,
       count(*) FILTER (NOT male) AS rest_events, avg(chosen::INT) FILTER (male) AS facet_rate,
       avg(chosen::INT) FILTER (NOT male) AS rest_rate, facet_rate - rest_rate AS rate_difference,
       facet_rate / nullif(rest_rate, 0) AS rate_ratio,
       avg(chosen::INT) FILTER (male AND truly) - avg(chosen::INT) FILTER (NOT male AND truly)
           AS recall_difference
FROM live_outcomes
JOIN (SELECT event_id, features[23] = 1 AS male FROM capture_ingest WHERE len(features) = 76)
    USING (event_id)
WHERE male IS NOT NULL
GROUP BY endpoint_name, hour_start, risk_class
