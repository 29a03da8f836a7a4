SELECT *, row_number() OVER (ORDER BY id DESC) <= 200 AS in_feed
FROM perf_history
QUALIFY id = max(id) OVER (PARTITION BY coalesce(nullif(instance_id, ''), 'vLLM-Node-Unknown'))
