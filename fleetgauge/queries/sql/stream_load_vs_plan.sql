WITH minutes AS (
    SELECT instance_id, date_trunc('minute', arrived_at) AS minute_start, count(*) AS readings,
           round(avg(vram_usage_percent)::DECIMAL(38, 9), 2) AS used
    FROM telemetry
    WHERE instance_id <> '' AND vram_usage_percent IS NOT NULL
    GROUP BY 1, 2
),
plans AS (SELECT id, round(100 * base_load::DECIMAL(28, 9), 2) AS planned FROM node_inventory)
SELECT instance_id, minute_start, readings, used::DOUBLE AS avg_vram_usage,
       planned::DOUBLE AS planned_percent,
       CASE WHEN planned IS NULL THEN 'unplanned' WHEN used > planned + 10 THEN 'over'
            WHEN used < planned - 10 THEN 'under' ELSE 'on_plan' END AS status
FROM minutes LEFT JOIN plans ON instance_id = id
