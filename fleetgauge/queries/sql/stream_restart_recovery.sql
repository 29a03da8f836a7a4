SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start,
       count(DISTINCT (instance_id, gpu_model)) AS history_rows,
       count(DISTINCT instance_id) AS nodes,
       count(*) AS input_rows,
       sum(kv_cache_evictions)::BIGINT AS kv_evictions,
       sum(requests_completed)::BIGINT AS requests_completed
FROM telemetry
WHERE instance_id IS NOT NULL
GROUP BY 1
