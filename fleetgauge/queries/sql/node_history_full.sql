SELECT row_number() OVER (ORDER BY id) AS position, * EXCLUDE (requests_completed)
FROM perf_history
WHERE instance_id = 'vLLM-Node-pool'
