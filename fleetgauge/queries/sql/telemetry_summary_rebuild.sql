WITH readings AS (SELECT DISTINCT * EXCLUDE (file_id, arrived_at) FROM ($_timed_readings)),
history AS (
    SELECT instance_id, gpu_model, $_measures
    FROM readings
    GROUP BY instance_id, gpu_model, time_bucket(INTERVAL 5 SECOND, reading_at)
)
$_summary_of_history
