instance_id,
coalesce(nullif(instance_id, ''), 'Unknown') AS name,
coalesce(nullif(gpu_model, ''), '—') AS gpu,
coalesce(round(avg_throughput::DECIMAL(38, 9))::VARCHAR, 'NaN') AS throughput,
coalesce(round(peak_vram_usage::DECIMAL(38, 9), 1)::VARCHAR, 'NaN') || '%' AS peak_vram,
coalesce(round(100 * avg_kv_hit_rate::DECIMAL(28, 9), 1) || '%', '—') AS kv_hit,
coalesce(round(avg_ttft_ms::DECIMAL(38, 9))::VARCHAR, '—') AS ttft,
CASE WHEN peak_vram_usage >= 94.95 THEN 'CRITICAL' WHEN peak_vram_usage >= 79.95 THEN 'HIGH'
     ELSE 'Normal' END AS severity
