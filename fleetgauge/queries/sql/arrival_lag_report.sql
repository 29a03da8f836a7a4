WITH lags AS (
    SELECT instance_id,
           date_diff('microsecond', reading_at, arrived_at) / 1e6 AS lag_s,
           reading_at < max(reading_at) OVER (
               PARTITION BY instance_id ORDER BY arrived_at, file_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS overtaken
    FROM ($_timed_readings)
)
SELECT instance_id, count(*) AS readings, min(lag_s) AS min_lag_s,
       list(lag_s ORDER BY lag_s)[(count(*) + 1) // 2] AS median_lag_s,
       max(lag_s) AS max_lag_s,
       count(*) FILTER (lag_s > 60) AS late_readings,
       count(*) FILTER (overtaken) AS out_of_order,
       abs(median_lag_s) > 30 AS clock_suspect
FROM lags
GROUP BY 1
