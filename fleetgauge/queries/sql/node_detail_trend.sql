SELECT row_number() OVER (ORDER BY id)::INT AS position, id,
       coalesce(strftime(updated_at, '%H:%M:%S'), '') AS time_label,
       coalesce(avg_throughput, 0) AS throughput,
       coalesce(peak_vram_usage, 0) AS vram,
       coalesce(avg_ttft_ms, 0) AS ttft
FROM (FROM ($_timed_history) WHERE instance_id = 'vLLM-Node-pool' ORDER BY id DESC LIMIT 60)
