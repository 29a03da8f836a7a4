SELECT coalesce(nullif(instance_id, ''), 'Unknown') AS name, id AS latest_id, gpu_model,
       last_update_time
FROM perf_history
WHERE name NOT IN (SELECT id FROM node_inventory)
QUALIFY id = max(id) OVER (PARTITION BY name)
