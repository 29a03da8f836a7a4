WITH taken AS (
    FROM ($_timed_history)
    WHERE instance_id <> ''
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY id DESC) <= 20
),
points AS (
    SELECT instance_id, 21 - row_number() OVER (PARTITION BY instance_id ORDER BY id DESC) AS slot,
           updated_at,
           coalesce(avg_throughput, 0) AS throughput,
           coalesce(peak_vram_usage, 0) AS vram,
           coalesce(avg_ttft_ms, 0) AS ttft
    FROM (FROM taken QUALIFY $_is_fresh)
),
slots AS (
    SELECT instance_id, unnest(range(1, 21)) AS slot, count(*)::INT AS points_shown
    FROM points
    GROUP BY instance_id
)
SELECT instance_id, slot::INT AS slot, coalesce(strftime(updated_at, '%H:%M:%S'), '') AS time_label,
       throughput, vram, ttft, points_shown, 95::DOUBLE AS oom_threshold
FROM slots LEFT JOIN points USING (instance_id, slot)
