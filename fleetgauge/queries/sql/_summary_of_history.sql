-- The node summary of a relation named history.
SELECT *, $_health_score AS health_score
FROM (
    SELECT instance_id,
           max(gpu_model) AS gpu_model,
           round(sum(avg_throughput::DECIMAL(38, 9)))::BIGINT AS total_tokens,
           round(avg(avg_throughput)::DECIMAL(38, 9), 2)::DOUBLE AS avg_throughput,
           count(*) FILTER (peak_vram_usage > 90) AS vram_exceed_count,
           round((vram_exceed_count / 12)::DECIMAL(38, 9), 1)::DOUBLE AS vram_high_duration_min,
           round(max(peak_vram_usage)::DECIMAL(38, 9), 2)::DOUBLE AS peak_vram_usage,
           round(avg(avg_vram_usage)::DECIMAL(38, 9), 2)::DOUBLE AS avg_vram_usage,
           count(*) FILTER (kv_evictions_in_batch > 0) AS kv_eviction_count,
           sum(kv_evictions_in_batch)::BIGINT AS total_kv_evictions,
           round(avg(avg_kv_hit_rate)::DECIMAL(38, 9), 3)::DOUBLE AS avg_kv_hit_rate,
           round((count(*) FILTER (avg_vram_usage < 30) / 12)::DECIMAL(38, 9), 1)::DOUBLE
               AS idle_duration_min,
           round(avg(avg_ttft_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_ttft_ms,
           round(max(avg_ttft_ms)::DECIMAL(38, 9), 2)::DOUBLE AS max_ttft_ms,
           round(avg(avg_pipeline_latency)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pipeline_latency,
           round(avg(avg_gpu_util)::DECIMAL(38, 9), 2)::DOUBLE AS avg_gpu_util,
           sum(requests_completed)::BIGINT AS total_requests_completed,
           count(*) AS record_count,
           min(last_update_time) AS data_start,
           max(last_update_time) AS data_end
    FROM history
    GROUP BY instance_id
)
