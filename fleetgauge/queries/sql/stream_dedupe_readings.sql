SELECT first(file_id ORDER BY arrived_at, file_id) AS file_id, min(arrived_at) AS arrived_at,
       * EXCLUDE (file_id, arrived_at)
FROM telemetry
WHERE instance_id <> '' AND "timestamp" <> ''
GROUP BY ALL
UNION
FROM telemetry
WHERE (instance_id <> '' AND "timestamp" <> '') IS NOT TRUE
