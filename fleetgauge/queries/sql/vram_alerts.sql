SELECT instance_id, peak_vram_usage, coalesce(kv_evictions_in_batch, 0) AS kv_evictions,
       'CRITICAL: VRAM Overflow Risk on ' || instance_id AS title,
       'Peak VRAM: ' || round(peak_vram_usage::DECIMAL(38, 9), 1) || '% — KV evictions: '
           || kv_evictions || ' — OOM threshold exceeded. Recommend scaling out immediately.' AS detail
FROM perf_history
WHERE instance_id <> ''
QUALIFY id = max(id) OVER (PARTITION BY instance_id) AND peak_vram_usage >= 95
