SELECT *, least(throughput / 25, 100) AS throughput_gauge, least(ttft / 6, 100) AS ttft_gauge
FROM (
    SELECT instance_id, id,
           round(throughput::DECIMAL(38, 9))::DOUBLE AS throughput,
           round(vram::DECIMAL(38, 9), 1)::DOUBLE AS vram,
           round(ttft::DECIMAL(38, 9))::DOUBLE AS ttft
    FROM ($trend_buffer)
    QUALIFY id = max(id) OVER (PARTITION BY instance_id)
)
