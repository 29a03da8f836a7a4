SELECT updated_at::DATE AS day, count(*) AS row_count, count(DISTINCT instance_id) AS nodes,
       min(id) AS min_id, max(id) AS max_id,
       sum(kv_evictions_in_batch)::BIGINT AS kv_evictions,
       sum(requests_completed)::BIGINT AS requests_completed
FROM ($_timed_history)
GROUP BY 1
