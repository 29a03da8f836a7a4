WITH days AS (
    SELECT instance_id, day, record_count, $_health_score AS health_score,
           $_health_band AS health_band
    FROM (
        SELECT instance_id, updated_at::DATE AS day, $_health_inputs
        FROM ($_timed_history)
        WHERE instance_id <> '' AND updated_at IS NOT NULL
        GROUP BY 1, 2
    )
)
SELECT *, lag(day) OVER node AS previous_day, lag(health_score) OVER node AS previous_score,
       CASE WHEN previous_day IS NULL THEN 'first'
            WHEN health_band = lag(health_band) OVER node THEN 'same'
            WHEN health_score > previous_score THEN 'worse' ELSE 'better' END AS band_change
FROM days
WINDOW node AS (PARTITION BY instance_id ORDER BY day)
