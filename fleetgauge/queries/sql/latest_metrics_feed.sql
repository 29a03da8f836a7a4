SELECT row_number() OVER (ORDER BY id DESC)::INT AS position, * EXCLUDE (id, in_feed)
FROM ($latest_per_node)
WHERE in_feed
