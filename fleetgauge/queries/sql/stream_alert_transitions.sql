WITH states AS (
    SELECT file_id, instance_id, arrived_at, vram_usage_percent,
           coalesce(last_value(CASE WHEN vram_usage_percent >= 95 THEN 'raised'
                                    WHEN vram_usage_percent < 80 THEN 'cleared' END IGNORE NULLS)
                    OVER (PARTITION BY instance_id ORDER BY arrived_at, file_id), 'cleared') AS transition
    FROM (SELECT DISTINCT * FROM telemetry)
    WHERE instance_id <> ''
),
changes AS (
    FROM states
    QUALIFY transition <> lag(transition, 1, 'cleared')
        OVER (PARTITION BY instance_id ORDER BY arrived_at, file_id)
)
SELECT *, (row_number() OVER (PARTITION BY instance_id ORDER BY arrived_at, file_id) + 1) // 2 AS alert_no
FROM changes
