WITH readings AS (SELECT *, date_trunc('minute', reading_at) AS minute_start FROM ($_timed_readings)),
rates AS (
    SELECT minute_start, sum(rate) AS fleet_throughput
    FROM (SELECT minute_start, avg(throughput_tokens_s) AS rate FROM readings GROUP BY 1, instance_id)
    GROUP BY 1
)
SELECT minute_start, count(*) AS readings, count(DISTINCT instance_id) AS nodes,
       count(DISTINCT instance_id) FILTER (vram_usage_percent > 90) AS overloaded_nodes,
       fleet_throughput, avg(ttft_ms) AS avg_ttft_ms, max(vram_usage_percent) AS peak_vram_usage,
       sum(kv_cache_evictions)::BIGINT AS kv_evictions,
       sum(requests_completed)::BIGINT AS requests_completed
FROM readings JOIN rates USING (minute_start)
GROUP BY minute_start, fleet_throughput
