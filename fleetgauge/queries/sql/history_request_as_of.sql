SELECT request_id, calls.instance_id, requested_at, id AS history_id, peak_vram_usage, avg_ttft_ms,
       date_diff('microsecond', updated_at, requested_at) / 1e6 AS age_s
FROM history_requests AS calls
LEFT JOIN ($_timed_history) AS states
       ON calls.instance_id = states.instance_id AND updated_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, id DESC) = 1
