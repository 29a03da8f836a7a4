WITH marked AS (
    SELECT *, reading_at > lag(reading_at) OVER node + INTERVAL 30 SECOND AS opens
    FROM ($_timely_readings)
    WINDOW node AS (PARTITION BY instance_id ORDER BY reading_at, file_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY instance_id ORDER BY reading_at) AS session_no
    FROM marked
)
SELECT instance_id, min(reading_at) AS started_at, max(reading_at) AS ended_at, count(*) AS readings,
       max(vram_usage_percent) AS peak_vram_usage,
       sum(kv_cache_evictions)::BIGINT AS kv_evictions,
       sum(requests_completed)::BIGINT AS requests_completed
FROM numbered
GROUP BY instance_id, session_no
