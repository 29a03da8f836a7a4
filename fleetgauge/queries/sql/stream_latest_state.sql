SELECT instance_id, reading_at, file_id, gpu_model, vram_usage_percent, kv_cache_hit_rate, ttft_ms,
       throughput_tokens_s,
       CASE WHEN vram_usage_percent >= 94.95 THEN 'CRITICAL'
            WHEN vram_usage_percent >= 79.95 THEN 'HIGH' ELSE 'Normal' END AS severity
FROM ($_timed_readings)
WHERE reading_at <= arrived_at + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY reading_at DESC, file_id DESC) = 1
