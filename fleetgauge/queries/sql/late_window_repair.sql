SELECT instance_id, date_trunc('minute', reading_at) AS minute_start, count(*) AS readings,
       count(*) FILTER (arrived_at > reading_at + INTERVAL 60 SECOND) AS late_readings,
       avg(throughput_tokens_s) AS avg_throughput, avg(ttft_ms) AS avg_ttft_ms,
       max(vram_usage_percent) AS peak_vram_usage,
       sum(kv_cache_evictions)::BIGINT AS kv_evictions,
       CASE late_readings WHEN 0 THEN 'unchanged' WHEN readings THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM ($_timed_readings)
GROUP BY 1, 2
