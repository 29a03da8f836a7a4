WITH states AS (
    SELECT gpu_model, vram_total_gb AS size, vram_usage_percent AS used
    FROM telemetry
    WHERE instance_id <> '' AND size > 0 AND used BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT gpu_model, count(*) AS nodes,
       count(*) FILTER (used > 90) AS overloaded_nodes, count(*) FILTER (used < 30) AS idle_nodes,
       sum(size) AS total_gb, sum(size * used / 100) AS used_gb,
       sum(size * greatest(0, 90 - used) / 100) AS headroom_gb,
       sum(size * greatest(0, used - 90) / 100) AS excess_gb
FROM states
GROUP BY 1
