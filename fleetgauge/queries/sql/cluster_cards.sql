SELECT nodes, total_tokens, $_tokens_text AS total_tokens_text, * EXCLUDE (nodes, total_tokens)
FROM (
    SELECT count(*) AS nodes,
           sum(coalesce(total_tokens, 0))::BIGINT AS total_tokens,
           sum(vram_exceed_count)::BIGINT AS vram_alerts,
           sum(kv_eviction_count)::BIGINT AS kv_eviction_batches,
           round(avg(coalesce(avg_ttft_ms, 0))::DECIMAL(38, 9))::DOUBLE AS avg_ttft_ms
    FROM ($summary_report)
)
WHERE nodes > 0
