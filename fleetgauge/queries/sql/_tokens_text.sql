CASE WHEN total_tokens >= 1e9 THEN round(total_tokens * 0.000000001, 1) || 'B'
     WHEN total_tokens >= 1e6 THEN round(total_tokens * 0.000001, 1) || 'M'
     WHEN total_tokens >= 1e3 THEN round(total_tokens * 0.001, 1) || 'K'
     ELSE coalesce(total_tokens, 0)::VARCHAR END
