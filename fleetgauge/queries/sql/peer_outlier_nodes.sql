WITH nodes AS (
    SELECT gpu_model, instance_id,
           (100 * round(avg(avg_ttft_ms)::DECIMAL(28, 9), 2))::DOUBLE AS hundredths
    FROM perf_history
    WHERE instance_id <> '' AND gpu_model <> '' AND avg_ttft_ms IS NOT NULL
    GROUP BY 1, 2
),
centred AS (SELECT *, median(hundredths) OVER (PARTITION BY gpu_model) AS centre FROM nodes),
spread AS (
    SELECT *, count(*) OVER model AS peers, median(abs(hundredths - centre)) OVER model AS deviation
    FROM centred
    WINDOW model AS (PARTITION BY gpu_model)
)
SELECT gpu_model, instance_id, hundredths / 100 AS avg_ttft_ms, peers, centre / 100 AS peer_median,
       deviation / 100 AS peer_mad, peers >= 5 AND hundredths - centre > 5 * deviation AS is_outlier
FROM spread
