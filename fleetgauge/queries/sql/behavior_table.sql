SELECT position, instance_id, coalesce(nullif(gpu_model, ''), '—') AS gpu, $_tokens_text AS tokens,
       round(coalesce(avg_ttft_ms, 0)::DECIMAL(38, 9))::VARCHAR AS ttft,
       vram_exceed_count,
       vram_high_duration_min::DECIMAL(18, 1) || ' min' AS vram_high,
       kv_eviction_count,
       coalesce(round(100 * avg_kv_hit_rate::DECIMAL(28, 9), 1) || '%', '—') AS kv_hit,
       CASE WHEN avg_kv_hit_rate > 0.8 THEN 'good' WHEN avg_kv_hit_rate > 0.6 THEN 'fair'
            ELSE 'poor' END AS kv_band,
       idle_duration_min::DECIMAL(18, 1) || ' min' AS idle,
       round(coalesce(avg_gpu_util, 0)::DECIMAL(38, 9), 1) || '%' AS gpu_util,
       health_score::DECIMAL(18, 1)::VARCHAR AS score,
       $_health_band AS health_band
FROM ($summary_report)
