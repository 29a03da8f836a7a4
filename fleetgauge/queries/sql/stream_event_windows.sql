SELECT time_bucket(INTERVAL 5 SECOND, reading_at) AS window_start, instance_id, gpu_model,
       count(*) AS readings, $_measures
FROM ($_timely_readings)
GROUP BY 1, 2, 3
