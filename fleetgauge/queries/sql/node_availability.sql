WITH pauses AS (
    SELECT instance_id, reading_at,
           date_diff('microsecond', lag(reading_at) OVER node, reading_at) / 1e6 AS pause_s
    FROM ($_timed_readings)
    WHERE reading_at BETWEEN arrived_at - INTERVAL 1 DAY AND arrived_at + INTERVAL 1 DAY
    WINDOW node AS (PARTITION BY instance_id ORDER BY reading_at)
)
SELECT instance_id, min(reading_at) AS first_at, max(reading_at) AS last_at,
       count(*) FILTER (pause_s > 30) AS outages,
       coalesce(sum(pause_s) FILTER (pause_s > 30), 0) AS outage_s,
       coalesce(max(pause_s) FILTER (pause_s > 30), 0) AS longest_outage_s,
       CASE WHEN first_at = last_at THEN 1
            ELSE 1 - 1e6 * outage_s / date_diff('microsecond', first_at, last_at) END AS availability
FROM pauses
GROUP BY 1
