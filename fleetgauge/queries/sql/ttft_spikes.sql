SELECT file_id, instance_id, reading_at, ttft_ms, list_avg(baseline) AS baseline_mean,
       list_stddev_samp(baseline) AS baseline_stddev,
       (ttft_ms - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT *, list(ttft_ms) OVER (
               PARTITION BY instance_id ORDER BY reading_at, file_id
               ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM ($_timed_readings)
    WHERE ttft_ms > 0
)
WHERE len(baseline) = 30 AND list_min(baseline) < list_max(baseline) AND z_score > 4
