count(*) AS record_count,
count(*) FILTER (peak_vram_usage > 90) AS vram_exceed_count,
count(*) FILTER (kv_evictions_in_batch > 0) AS kv_eviction_count,
round(avg(avg_ttft_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_ttft_ms
