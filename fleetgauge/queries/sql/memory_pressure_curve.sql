SELECT gpu_model, least(95, 5 * floor(vram_usage_percent / 5))::INT AS vram_bucket,
       count(*) AS readings,
       count(*) FILTER (kv_cache_evictions > 0) / count(*) AS eviction_share,
       avg(kv_cache_hit_rate) AS avg_kv_hit_rate, avg(request_queue_len) AS avg_queue_len,
       avg(ttft_ms) AS avg_ttft_ms, avg(throughput_tokens_s) AS avg_throughput
FROM (SELECT DISTINCT * FROM telemetry)
WHERE vram_usage_percent BETWEEN 0 AND 100
GROUP BY 1, 2
