-- uses: live_outcomes
SELECT endpoint_name, hour_start, sum(support)::BIGINT AS labeled_events,
       sum(hits) / sum(support) AS accuracy, avg(hits / greatest(predicted, 1)) AS macro_precision,
       avg(hits / greatest(support, 1)) AS macro_recall,
       avg(2 * hits / greatest(predicted + support, 1)) AS macro_f1,
       max(hits / greatest(support, 1)) FILTER (risk_class = 'High') AS high_risk_recall
FROM (
    SELECT endpoint_name, hour_start, risk_class, count(*) FILTER (truly) AS support,
           count(*) FILTER (chosen) AS predicted, count(*) FILTER (truly AND chosen) AS hits
    FROM live_outcomes
    GROUP BY ALL
)
GROUP BY ALL
