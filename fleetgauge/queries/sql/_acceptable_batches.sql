-- The telemetry's arrival batches that meet the history's constraints.
SELECT * EXCLUDE (readings)
FROM ($batch_metrics)
WHERE instance_id IS NOT NULL
  AND greatest(length(instance_id), length(gpu_model), length(last_update_time)) <= 50
