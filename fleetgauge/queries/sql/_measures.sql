round(avg(throughput_tokens_s)::DECIMAL(38, 9), 2)::DOUBLE AS avg_throughput,
round(max(vram_usage_percent)::DECIMAL(38, 9), 2)::DOUBLE AS peak_vram_usage,
round(avg(vram_usage_percent)::DECIMAL(38, 9), 2)::DOUBLE AS avg_vram_usage,
round(avg(cpu_gpu_pipeline_latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pipeline_latency,
round(avg(ttft_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_ttft_ms,
round(avg(kv_cache_hit_rate)::DECIMAL(38, 9), 3)::DOUBLE AS avg_kv_hit_rate,
sum(kv_cache_evictions)::BIGINT AS kv_evictions_in_batch,
round(avg(gpu_compute_util)::DECIMAL(38, 9), 2)::DOUBLE AS avg_gpu_util,
sum(requests_completed)::BIGINT AS requests_completed,
max("timestamp") AS last_update_time
