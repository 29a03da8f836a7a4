WITH numbers AS (
    SELECT gpu_model,
           COLUMNS(* EXCLUDE (file_id, arrived_at, "timestamp", instance_id, gpu_model))::DOUBLE
    FROM telemetry
)
SELECT gpu_model, field,
       count(*) AS row_count,
       count(*) FILTER (number IS NULL) AS null_count,
       count(*) FILTER (
           number < 0
           OR number > 1 AND field = 'kv_cache_hit_rate'
           OR number > 100 AND field IN ('vram_usage_percent', 'pcie_util_percent', 'gpu_compute_util')
       ) AS out_of_range,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM numbers UNPIVOT INCLUDE NULLS (number FOR field IN (COLUMNS(* EXCLUDE (gpu_model))))
GROUP BY 1, 2
