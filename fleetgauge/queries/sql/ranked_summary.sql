WITH report AS (
    SELECT position, instance_id,
           coalesce(COLUMNS(['total_tokens', 'avg_ttft_ms', 'vram_exceed_count',
                             'vram_high_duration_min', 'kv_eviction_count', 'avg_kv_hit_rate',
                             'idle_duration_min', 'avg_gpu_util', 'health_score']), 0)::DOUBLE
    FROM ($summary_report)
)
SELECT sort_column, instance_id, sort_value,
       row_number() OVER (PARTITION BY sort_column ORDER BY sort_value DESC, position) AS rank_desc,
       row_number() OVER (PARTITION BY sort_column ORDER BY sort_value, position) AS rank_asc
FROM report UNPIVOT (sort_value FOR sort_column IN (COLUMNS(* EXCLUDE (position, instance_id))))
