SELECT endpoint_name, period_seconds,
       to_timestamp(floor(epoch(inference_time) / period_seconds) * period_seconds) AS window_start,
       count(*) AS invocations, count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT *, unnest([60, 300]) AS period_seconds FROM endpoint_capture)
GROUP BY ALL
