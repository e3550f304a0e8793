-- uses: traffic_windows
SELECT *
FROM (
    SELECT endpoint_name, window_start, unnest(['server_errors', 'latency']) AS alarm_name,
           unnest([server_errors, mean_latency_ms]) AS observed,
           unnest([1, 30000])::DOUBLE AS threshold, invocations
    FROM traffic_windows
    WHERE period_seconds = 300
)
WHERE observed >= threshold
