SELECT minute_start,
       row_number() OVER (PARTITION BY minute_start ORDER BY avg_ttft_ms DESC, instance_id)::INT
           AS position,
       * EXCLUDE (minute_start)
FROM (
    SELECT date_trunc('minute', reading_at) AS minute_start, instance_id,
           round(avg(ttft_ms)::DECIMAL(38, 9), 2)::DOUBLE AS avg_ttft_ms, count(*) AS readings
    FROM ($_timed_readings)
    WHERE ttft_ms IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY position <= 5
