WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY id)
              - row_number() OVER (PARTITION BY instance_id, gpu_model ORDER BY id) AS run
    FROM perf_history
    WHERE instance_id <> '' AND gpu_model <> ''
),
periods AS (
    SELECT instance_id, gpu_model, min(id) AS first_id, max(id) AS last_id,
           count(*) AS record_count, first(last_update_time ORDER BY id) AS valid_from
    FROM runs
    GROUP BY instance_id, gpu_model, run
)
SELECT instance_id, row_number() OVER node AS period_no, * EXCLUDE (instance_id),
       lead(valid_from) OVER node AS valid_to, lead(first_id) OVER node IS NULL AS is_current
FROM periods
WINDOW node AS (PARTITION BY instance_id ORDER BY first_id)
