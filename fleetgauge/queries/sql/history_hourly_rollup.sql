SELECT date_trunc('hour', updated_at) AS hour_start, instance_id, gpu_model,
       count(*) AS record_count,
       count(*) FILTER (peak_vram_usage > 90) AS vram_exceed_count,
       count(*) FILTER (kv_evictions_in_batch > 0) AS kv_eviction_count,
       count(*) FILTER (avg_vram_usage < 30) AS idle_count,
       max(peak_vram_usage) AS peak_vram_usage,
       sum(avg_throughput) AS throughput_sum, count(avg_throughput) AS throughput_count,
       sum(avg_ttft_ms) AS ttft_sum, count(avg_ttft_ms) AS ttft_count,
       sum(kv_evictions_in_batch)::BIGINT AS kv_evictions,
       sum(requests_completed)::BIGINT AS requests_completed
FROM ($_timed_history)
GROUP BY 1, 2, 3
