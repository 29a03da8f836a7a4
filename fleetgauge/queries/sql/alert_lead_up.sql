WITH readings AS (FROM ($_timed_readings) WHERE vram_usage_percent IS NOT NULL),
onsets AS (
    FROM readings
    QUALIFY vram_usage_percent >= 95 AND lag(vram_usage_percent, 1, 0)
        OVER (PARTITION BY instance_id ORDER BY reading_at, file_id) < 95
)
SELECT onset.file_id, onset.instance_id, onset.reading_at AS onset_at, onset.vram_usage_percent,
       count(earlier.file_id) AS lead_readings,
       avg(earlier.vram_usage_percent) AS avg_vram_usage,
       avg(earlier.request_queue_len) AS avg_queue_len,
       avg(earlier.ttft_ms) AS avg_ttft_ms,
       sum(earlier.kv_cache_evictions)::BIGINT AS kv_evictions
FROM onsets AS onset
LEFT JOIN readings AS earlier
       ON earlier.instance_id = onset.instance_id
      AND earlier.reading_at >= onset.reading_at - INTERVAL 60 SECOND
      AND earlier.reading_at < onset.reading_at
GROUP BY 1, 2, 3, 4
