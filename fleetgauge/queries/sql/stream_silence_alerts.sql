SELECT instance_id, arrived_at AS last_heard_at, arrived_at + INTERVAL 60 SECOND AS alert_at,
       lead(arrived_at) OVER (PARTITION BY instance_id ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT instance_id, arrived_at FROM telemetry WHERE instance_id <> '')
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM telemetry)) > alert_at
