WITH peaks AS (
    SELECT instance_id, peak_vram_usage AS peak,
           lag(peak_vram_usage) OVER (PARTITION BY instance_id ORDER BY id) AS previous
    FROM perf_history
    WHERE instance_id <> '' AND peak_vram_usage IS NOT NULL
)
SELECT line::INT AS threshold, count(peak) AS alerting_rows,
       count(DISTINCT instance_id) AS alerted_nodes,
       count(peak) FILTER (previous IS NULL OR previous < line) AS alerts,
       alerting_rows / 12 AS alert_minutes
FROM range(80, 101) AS lines (line) LEFT JOIN peaks ON peak >= line
GROUP BY line
