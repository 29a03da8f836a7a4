-- All history rows with their update time, null where it is not valid.
SELECT *,
       CASE WHEN regexp_full_match(last_update_time, $_valid_time)
            THEN try_cast(last_update_time AS TIMESTAMP) END AS updated_at
FROM perf_history
