SELECT * EXCLUDE (apart)
FROM (
    SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies
    FROM (SELECT *, CASE WHEN coalesce(last_update_time, '') = '' THEN id END AS apart FROM perf_history)
    GROUP BY ALL
)
