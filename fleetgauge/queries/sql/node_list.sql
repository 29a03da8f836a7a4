SELECT row_number() OVER (ORDER BY instance_id) AS position, instance_id
FROM perf_history
WHERE instance_id <> ''
GROUP BY instance_id
