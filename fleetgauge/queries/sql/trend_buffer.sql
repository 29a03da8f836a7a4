WITH fresh AS (FROM perf_history QUALIFY $_is_fresh),
kept AS (FROM fresh QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY id DESC) <= 500)
SELECT instance_id, row_number() OVER (PARTITION BY instance_id ORDER BY id)::INT AS position,
       id, last_update_time,
       coalesce(avg_throughput, 0) AS throughput,
       coalesce(peak_vram_usage, 0) AS vram,
       coalesce(avg_ttft_ms, 0) AS ttft,
       coalesce(avg_pipeline_latency, 0) AS latency
FROM kept
