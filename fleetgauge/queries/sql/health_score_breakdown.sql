SELECT instance_id,
       60 * vram_exceed_count / record_count AS vram_points,
       30 * kv_eviction_count / record_count AS eviction_points,
       greatest(0, round(100 * avg_ttft_ms) - 20000) / 1000 AS latency_points,
       health_score,
       $_health_band AS health_band,
       CASE greatest(vram_points, eviction_points, latency_points)
            WHEN 0 THEN 'none' WHEN vram_points THEN 'vram' WHEN eviction_points THEN 'evictions'
            ELSE 'latency' END AS main_cause
FROM ($node_summary_refresh)
