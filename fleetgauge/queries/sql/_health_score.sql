round(least(100, (60 * vram_exceed_count + 30 * kv_eviction_count) / record_count
                 + greatest(0, (avg_ttft_ms - 200) / 10))::DECIMAL(18, 9), 1)::DOUBLE
