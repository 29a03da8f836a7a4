WITH judged AS (
    SELECT instance_id, id,
           (updated_at < TIMESTAMP '2026-03-14'
            AND row_number() OVER (PARTITION BY instance_id ORDER BY id DESC) > 60) IS TRUE AS moved
    FROM ($_timed_history)
)
FROM (
    SELECT instance_id, count(*) FILTER (NOT moved) AS kept_rows,
           count(*) FILTER (moved) AS archived_rows, min(id) FILTER (NOT moved) AS oldest_kept_id
    FROM judged
    GROUP BY 1
)
JOIN ($node_summary_refresh) USING (instance_id)
