WITH questions AS (
    SELECT DISTINCT instance_id, CASE WHEN row_limit > 0 THEN row_limit ELSE 0 END AS row_limit
    FROM history_requests
),
answers AS (
    SELECT * EXCLUDE (requests_completed)
    FROM perf_history JOIN questions USING (instance_id)
    QUALIFY row_limit = 0
         OR row_number() OVER (PARTITION BY instance_id, row_limit ORDER BY id DESC) <= row_limit
)
SELECT row_limit, row_number() OVER (PARTITION BY instance_id, row_limit ORDER BY id) AS position,
       * EXCLUDE (row_limit)
FROM answers
