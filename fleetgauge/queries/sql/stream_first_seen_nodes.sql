SELECT coalesce(nullif(instance_id, ''), 'Unknown') AS name, file_id, arrived_at AS first_seen_at,
       gpu_model
FROM telemetry
WHERE name NOT IN (SELECT instance_id FROM perf_history)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY arrived_at, file_id) = 1
