WITH history AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_start) AS batch_no
    FROM ($batch_metrics)
    WHERE instance_id IS NOT NULL
),
refreshes AS (
    SELECT DISTINCT batch_no // 12 AS refresh_no, batch_start AS last_batch_start
    FROM history
    WHERE batch_no % 12 = 0
)
SELECT *, $_health_score AS health_score
FROM (
    SELECT refresh_no, instance_id, last_batch_start, $_health_inputs
    FROM refreshes JOIN history ON batch_start <= last_batch_start
    GROUP BY 1, 2, 3
)
