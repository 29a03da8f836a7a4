SELECT instance_id,
       record_count,
       first_value(instance_id) OVER (alike ORDER BY record_count DESC, instance_id) AS usual_name,
       count(*) OVER alike AS spellings
FROM (SELECT instance_id, count(*) AS record_count FROM perf_history GROUP BY instance_id)
WHERE instance_id <> ''
WINDOW alike AS (PARTITION BY lower(strip_accents(trim(instance_id, ' '))))
QUALIFY spellings > 1
