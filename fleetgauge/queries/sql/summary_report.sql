SELECT row_number() OVER (ORDER BY health_score DESC, instance_id) AS position, *
FROM ($node_summary_refresh)
WHERE starts_with(instance_id, 'vLLM-Node-')
