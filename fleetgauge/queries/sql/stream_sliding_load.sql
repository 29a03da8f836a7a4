SELECT window_start, instance_id, count(*) AS readings,
       avg(vram_usage_percent) AS avg_vram_usage, avg(request_queue_len) AS avg_queue_len,
       avg(ttft_ms) AS avg_ttft_ms, sum(kv_cache_evictions)::BIGINT AS kv_evictions,
       count(*) FILTER (vram_usage_percent > 90) AS overloaded_readings,
       overloaded_readings > readings / 2 AS sustained
FROM (
    SELECT *, date_trunc('minute', arrived_at) - INTERVAL 1 MINUTE * unnest(range(5)) AS window_start
    FROM telemetry
    WHERE instance_id <> ''
)
GROUP BY 1, 2
