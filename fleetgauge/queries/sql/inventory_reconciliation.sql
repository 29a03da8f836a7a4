WITH heard AS (
    SELECT instance_id, count(DISTINCT file_id) AS files, max(arrived_at) AS last_arrived_at
    FROM telemetry
    WHERE instance_id <> ''
    GROUP BY 1
),
nodes AS (
    SELECT *, date_diff('microsecond', last_arrived_at, (SELECT max(arrived_at) FROM telemetry))
                  / 1e6 AS silent_s
    FROM heard FULL JOIN node_inventory ON instance_id = id
)
SELECT coalesce(instance_id, id) AS instance_id,
       CASE WHEN id IS NULL THEN 'unlisted' WHEN files IS NULL THEN 'never_reported'
            WHEN silent_s > 60 THEN 'silent' ELSE 'live' END AS status,
       coalesce(files, 0) AS readings, last_arrived_at, silent_s
FROM nodes
