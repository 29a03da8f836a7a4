SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start, instance_id, gpu_model,
       count(*) AS readings, $_measures
FROM telemetry
GROUP BY 1, 2, 3
