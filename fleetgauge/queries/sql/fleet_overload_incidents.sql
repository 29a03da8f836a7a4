WITH windows AS (
    SELECT time_bucket(INTERVAL 30 SECOND, reading_at) AS window_start,
           count(DISTINCT instance_id) AS reporting,
           list(DISTINCT instance_id) FILTER (vram_usage_percent > 90) AS overloaded
    FROM ($_timed_readings)
    GROUP BY 1
),
strained AS (
    SELECT *, epoch(window_start) - 30 * row_number() OVER (ORDER BY window_start) AS incident
    FROM windows
    WHERE len(overloaded) >= 3 AND 3 * len(overloaded) >= reporting
)
SELECT min(window_start) AS started_at, max(window_start) + INTERVAL 30 SECOND AS ended_at,
       count(*) AS windows, max(len(overloaded)) AS peak_overloaded_nodes,
       len(list_distinct(flatten(list(overloaded)))) AS affected_nodes
FROM strained
GROUP BY incident
