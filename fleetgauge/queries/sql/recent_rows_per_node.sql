SELECT row_number() OVER (PARTITION BY instance_id ORDER BY id)::INT AS position, *
FROM (
    SELECT * EXCLUDE (requests_completed)
    FROM perf_history
    WHERE instance_id <> ''
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY id DESC) <= 20
)
