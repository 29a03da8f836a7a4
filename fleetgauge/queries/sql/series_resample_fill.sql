SELECT instance_id, tick, file_id, vram_usage_percent, ttft_ms, throughput_tokens_s,
       date_diff('microsecond', reading_at, tick) / 1e6 AS age_s
FROM (
    SELECT *, time_bucket(INTERVAL 5 SECOND, reading_at) + INTERVAL 5 SECOND * unnest(range(13)) AS tick
    FROM ($_timed_readings)
)
WHERE age_s >= 0 AND age_s < 60
QUALIFY row_number() OVER (PARTITION BY instance_id, tick ORDER BY reading_at DESC, file_id DESC) = 1
