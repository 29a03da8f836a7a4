WITH overloads AS (
    SELECT instance_id, time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start,
           max(vram_usage_percent) AS peak_vram_usage
    FROM telemetry
    WHERE instance_id <> ''
    GROUP BY 1, 2
    HAVING peak_vram_usage > 90
)
SELECT overloads.*, count(file_id) AS evicting_readings,
       coalesce(sum(kv_cache_evictions), 0)::BIGINT AS kv_evictions,
       min(arrived_at) AS first_eviction_at
FROM overloads
LEFT JOIN telemetry
       ON telemetry.instance_id = overloads.instance_id
      AND kv_cache_evictions > 0
      AND arrived_at >= batch_start + INTERVAL 5 SECOND
      AND arrived_at < batch_start + INTERVAL 35 SECOND
GROUP BY ALL
