WITH reports AS (
    FROM telemetry
    WHERE instance_id <> '' AND gpu_model <> '' AND vram_total_gb > 0
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT coalesce(listed.id, instance_id) AS id,
       coalesce(gpu_model, listed.gpu) AS gpu,
       coalesce(vram_total_gb, listed.vram_total) AS vram_total,
       base_load,
       CASE WHEN listed.id IS NULL THEN 'inserted'
            WHEN instance_id IS NULL
              OR listed.gpu = gpu_model AND listed.vram_total = vram_total_gb THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM node_inventory AS listed FULL JOIN reports ON listed.id = instance_id
