SELECT ['model_day', 'model', 'day', 'total'][grouping(gpu_model, day) + 1] AS level,
       gpu_model, day, count(*) AS record_count,
       count(DISTINCT nullif(instance_id, '')) AS nodes,
       avg(avg_throughput) AS avg_throughput, avg(avg_ttft_ms) AS avg_ttft_ms,
       avg(avg_kv_hit_rate) AS avg_kv_hit_rate, avg(avg_gpu_util) AS avg_gpu_util,
       count(*) FILTER (peak_vram_usage > 90) / count(*) AS overload_share,
       count(*) FILTER (kv_evictions_in_batch > 0) / count(*) AS eviction_share
FROM (SELECT *, updated_at::DATE AS day FROM ($_timed_history))
GROUP BY CUBE (gpu_model, day)
HAVING count(*) > 0
