SELECT $_overview_columns
FROM perf_history
QUALIFY id = max(id) OVER (PARTITION BY instance_id)
