WITH shifted AS (
    SELECT passed.*, nullif(gpu, '') AS listed_model,
           if(clock_suspect, round(median_lag_s * 1e6)::BIGINT, 0) AS shift,
           CASE WHEN regexp_full_match("timestamp", $_valid_time)
                THEN try_cast("timestamp" AS TIMESTAMP) + to_microseconds(shift) END AS own_time,
           abs(date_diff('microsecond', own_time, arrived_at)) <= 86400e6 AS believed,
           len(list_filter([vram_total_gb, vram_usage_percent, kv_cache_hit_rate,
               kv_cache_evictions, request_queue_len, active_requests, requests_completed, ttft_ms,
               tpot_ms, throughput_tokens_s, pcie_bandwidth_gbps, pcie_util_percent,
               cpu_ram_used_gb, gpu_compute_util, cpu_gpu_pipeline_latency_ms], lambda x: x < 0))
           + len(list_filter([vram_usage_percent > 100, kv_cache_hit_rate > 1,
               pcie_util_percent > 100, gpu_compute_util > 100], lambda x: x)) AS removed
    FROM ($stream_dedupe_readings) AS passed
    LEFT JOIN ($arrival_lag_report) USING (instance_id)
    LEFT JOIN node_inventory ON id = instance_id
    WHERE instance_id <> ''
)
SELECT file_id, arrived_at, "timestamp", instance_id,
       if(believed, own_time, arrived_at) AS reading_at,
       if(believed, if(shift = 0, 'clock', 'shifted'), 'arrival') AS time_source,
       coalesce(nullif(gpu_model, ''), listed_model) AS gpu_model,
       nullif(shifted.gpu_model, '') IS NULL AND listed_model IS NOT NULL AS model_filled,
       if(vram_total_gb >= 0, vram_total_gb, NULL) AS vram_total_gb,
       if(vram_usage_percent BETWEEN 0 AND 100, vram_usage_percent, NULL) AS vram_usage_percent,
       if(kv_cache_hit_rate BETWEEN 0 AND 1, kv_cache_hit_rate, NULL) AS kv_cache_hit_rate,
       if(kv_cache_evictions >= 0, kv_cache_evictions, NULL) AS kv_cache_evictions,
       if(request_queue_len >= 0, request_queue_len, NULL) AS request_queue_len,
       if(active_requests >= 0, active_requests, NULL) AS active_requests,
       if(requests_completed >= 0, requests_completed, NULL) AS requests_completed,
       if(ttft_ms >= 0, ttft_ms, NULL) AS ttft_ms,
       if(tpot_ms >= 0, tpot_ms, NULL) AS tpot_ms,
       if(throughput_tokens_s >= 0, throughput_tokens_s, NULL) AS throughput_tokens_s,
       if(pcie_bandwidth_gbps >= 0, pcie_bandwidth_gbps, NULL) AS pcie_bandwidth_gbps,
       if(pcie_util_percent BETWEEN 0 AND 100, pcie_util_percent, NULL) AS pcie_util_percent,
       if(cpu_ram_used_gb >= 0, cpu_ram_used_gb, NULL) AS cpu_ram_used_gb,
       if(gpu_compute_util BETWEEN 0 AND 100, gpu_compute_util, NULL) AS gpu_compute_util,
       if(cpu_gpu_pipeline_latency_ms >= 0, cpu_gpu_pipeline_latency_ms, NULL)
           AS cpu_gpu_pipeline_latency_ms,
       removed::INTEGER AS values_removed
FROM shifted
