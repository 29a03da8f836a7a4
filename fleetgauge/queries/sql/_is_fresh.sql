(coalesce(last_update_time, '') = ''
 OR last_update_time IS DISTINCT FROM lag(last_update_time) OVER (PARTITION BY instance_id ORDER BY id))
