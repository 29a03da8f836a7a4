WITH conditions AS (
    SELECT *, unnest(['overload', 'eviction', 'idle']) AS kind,
           unnest([peak_vram_usage > 90, kv_evictions_in_batch > 0, avg_vram_usage < 30]) AS met
    FROM ($_timed_history)
    WHERE instance_id <> '' AND updated_at IS NOT NULL
),
marked AS (
    SELECT *, lag(met) OVER node
              AND updated_at <= lag(updated_at) OVER node + INTERVAL 60 SECOND AS continues
    FROM conditions
    WINDOW node AS (PARTITION BY instance_id, kind ORDER BY updated_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY instance_id, kind ORDER BY updated_at, id) AS episode
    FROM marked
    WHERE met
)
SELECT kind, first(id ORDER BY updated_at, id) AS first_id, instance_id,
       min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS record_count,
       count(*) / 12 AS duration_min, max(peak_vram_usage) AS peak_vram_usage,
       sum(kv_evictions_in_batch)::BIGINT AS kv_evictions
FROM numbered
GROUP BY kind, instance_id, episode
