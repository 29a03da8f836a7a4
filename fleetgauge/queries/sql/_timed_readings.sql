-- Distinct telemetry rows with a node and a valid time.
SELECT DISTINCT *, try_cast("timestamp" AS TIMESTAMP) AS reading_at
FROM telemetry
WHERE instance_id <> '' AND regexp_full_match("timestamp", $_valid_time) AND reading_at IS NOT NULL
