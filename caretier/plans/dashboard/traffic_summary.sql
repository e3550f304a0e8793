-- uses: traffic_windows
WITH series AS (SELECT * FROM traffic_windows WHERE period_seconds = 300)
SELECT endpoint_name, window_start, invocations, mean_latency_ms,
       sum(invocations) OVER endpoint::BIGINT AS total_invocations,
       coalesce(avg(mean_latency_ms) OVER endpoint, 0) AS avg_latency_ms
FROM series
WHERE epoch(window_start) > (SELECT epoch(max(window_start)) FROM series) - 36 * 300
WINDOW endpoint AS (PARTITION BY endpoint_name)
