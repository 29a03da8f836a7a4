WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY id) - 1 AS place,
           count(*) OVER (PARTITION BY instance_id) AS size
    FROM perf_history
    WHERE instance_id <> ''
)
SELECT instance_id, (place * least(size, 60) // size + 1)::INT AS point, count(*) AS record_count,
       min(id) AS first_id, max(id) AS last_id,
       min(peak_vram_usage) AS min_vram, max(peak_vram_usage) AS max_vram,
       avg(avg_throughput) AS avg_throughput, avg(avg_ttft_ms) AS avg_ttft_ms
FROM places
GROUP BY 1, 2
