SELECT gpu_model, metric, len(sorted) AS value_count,
       sorted[ceil(50 * value_count / 100)::BIGINT] AS p50,
       sorted[ceil(95 * value_count / 100)::BIGINT] AS p95,
       sorted[ceil(99 * value_count / 100)::BIGINT] AS p99,
       sorted[-1] AS max_value
FROM (
    SELECT gpu_model, metric, list(latency ORDER BY latency) AS sorted
    FROM (SELECT DISTINCT * FROM telemetry)
         UNPIVOT (latency FOR metric IN (ttft_ms, tpot_ms, cpu_gpu_pipeline_latency_ms))
    WHERE latency >= 0
    GROUP BY 1, 2
)
