WITH holds AS (
    SELECT *, least(5, coalesce(date_diff('microsecond', reading_at, lead(reading_at) OVER node), 0) / 1e6)
                  AS held_s
    FROM ($_timed_readings)
    WINDOW node AS (PARTITION BY instance_id ORDER BY reading_at, file_id)
)
SELECT instance_id, count(*) AS readings, sum(held_s) AS covered_s,
       coalesce(sum(throughput_tokens_s * held_s), 0) AS tokens,
       coalesce(sum(held_s) FILTER (vram_usage_percent > 90), 0) AS overload_s,
       coalesce(sum(held_s) FILTER (vram_usage_percent < 30), 0) AS idle_s
FROM holds
GROUP BY 1
