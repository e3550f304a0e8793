SELECT date_trunc('hour', ended_at) AS hour_start,
       count(*) AS completed_jobs,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_duration_seconds
FROM (SELECT DISTINCT * FROM scoring_job)
WHERE job_status = 'Completed' AND ended_at >= started_at
GROUP BY ALL
