WITH cells AS (
    SELECT DISTINCT file_id, gpu_model, metric, number
    FROM telemetry UNPIVOT INCLUDE NULLS (number FOR metric IN (
        gpu_compute_util, kv_cache_evictions, kv_cache_hit_rate, pcie_util_percent,
        request_queue_len, throughput_tokens_s, ttft_ms, vram_usage_percent
    ))
    WHERE gpu_model <> ''
)
SELECT a.gpu_model, a.metric AS metric_a, b.metric AS metric_b,
       count(a.number + b.number) AS pairs,
       nullif(corr(a.number, b.number), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b ON a.file_id = b.file_id AND a.metric < b.metric
GROUP BY 1, 2, 3
