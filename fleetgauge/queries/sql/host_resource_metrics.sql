SELECT instance_id, count(*) AS readings,
       avg(request_queue_len) AS avg_queue_len, max(request_queue_len) AS max_queue_len,
       avg(active_requests) AS avg_active_requests, avg(tpot_ms) AS avg_tpot_ms,
       avg(pcie_bandwidth_gbps) AS avg_pcie_bandwidth_gbps,
       avg(pcie_util_percent) AS avg_pcie_util_percent,
       max(cpu_ram_used_gb) AS max_cpu_ram_used_gb,
       avg(vram_total_gb * vram_usage_percent / 100) AS avg_vram_used_gb
FROM (SELECT DISTINCT * FROM telemetry)
WHERE instance_id <> ''
GROUP BY 1
