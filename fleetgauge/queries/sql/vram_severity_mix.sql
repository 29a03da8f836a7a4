SELECT instance_id,
       count(*) FILTER (peak_vram_usage >= 94.95) AS critical_rows,
       count(*) FILTER (peak_vram_usage >= 79.95 AND peak_vram_usage < 94.95) AS high_rows,
       count(*) - critical_rows - high_rows AS normal_rows,
       count(*) FILTER (peak_vram_usage >= 95) AS alert_rows,
       count(*) AS record_count,
       critical_rows / record_count AS critical_share
FROM perf_history
GROUP BY 1
