SELECT instance_id, sum(kv_cache_evictions)::BIGINT AS estimated_evictions,
       (sum(sum(kv_cache_evictions)) OVER ())::BIGINT AS fleet_evictions
FROM telemetry
WHERE instance_id <> '' AND kv_cache_evictions > 0
GROUP BY 1
QUALIFY 1000 * estimated_evictions >= fleet_evictions
