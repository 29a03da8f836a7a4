SELECT *, $_health_score AS health_score
FROM (
    SELECT id, instance_id, count(*) OVER span AS record_count,
           count(*) FILTER (peak_vram_usage > 90) OVER span AS vram_exceed_count,
           count(*) FILTER (kv_evictions_in_batch > 0) OVER span AS kv_eviction_count,
           round((avg(avg_ttft_ms) OVER span)::DECIMAL(38, 9), 2)::DOUBLE AS avg_ttft_ms
    FROM perf_history
    WHERE instance_id <> ''
    WINDOW span AS (PARTITION BY instance_id ORDER BY id ROWS 59 PRECEDING)
)
