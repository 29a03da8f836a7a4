"""Synthetic test data for a small fleet, covering the edge cases that the schemas allow.

One hot key has over a third of the rows, values and gaps fall exactly on thresholds, timestamps
are tied or out of order, and the time range spans New York's daylight saving time gap.
"""

import json
import random

from fleetgauge.sources import schemas
from tests.support import at, format_timestamp

POOL_NODE = "vLLM-Node-pool"
NODE_NAMES = [POOL_NODE] * 9 + [
    "vLLM-Node-01",
    "vLLM-Node-01 ",
    "vllm-node-01",
    "vLLM-Node-",
    "vLLM-Node-～",
    "vLLM-Node-" + "\U0001f600" * 40,
    "vLLM-Node-" + "x" * 41,
    "vLLM-Node-Unknown",
    "Unknown",
    "edge-vLLM-Node-7",
    " ",
    "",
]
GPU_MODELS = ["QX70"] * 8 + ["ZR9"] * 4 + ["qx70", "", None]
BOUNDARY_PERCENTS = [
    0,
    29.99,
    30,
    79.94,
    79.95,
    80,
    90,
    90.01,
    94.95,
    94.96,
    95,
    99.5,
    100,
    127.5,
    -1,
]
INVALID_TIMES = [
    None,
    "",
    "n/a",
    "2026-02-30T10:00:00",
    "2026-03-08T24:00:00",
    "2026-03-08T01:59:60",
    "2026-03-08 02:00:00",
    "2026-03-08T02:00:00.",
    "2026-03-08T02:00:00.1234567",
    "2026-03-08T02:00:00Z",
    "2026-03-08T02:00:00\n",
]
MALFORMED_BODIES = [
    "",
    " \r\n\t",
    "null",
    "17",
    "retry later",
    "{state: down",
    "{}",
    "\ufeff{}",
]


def generate_tables(seed=1):
    rng = random.Random(seed)
    return {
        "telemetry": _generate_telemetry(rng, 700),
        "raw_logs": _generate_raw_logs(rng, 260),
        "perf_history": _history(rng, 900),
        "node_inventory": _generate_inventory(rng),
        "history_requests": _generate_requests(rng, 80),
    }


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _generate_percent(rng):
    return (
        float(rng.choice(BOUNDARY_PERCENTS))
        if rng.random() < 0.7
        else round(rng.uniform(0, 100), 2)
    )


def _generate_ttft(rng):
    edge_case = rng.choice([200.0, 200.05, 100.005, -1.0, 0.0, 1500.5, 3200.0, 9000.25])
    return edge_case if rng.random() < 0.1 else round(rng.gauss(260, 60), 2)


def _generate_reading(rng, arrival_s):
    clock_skew_s = rng.choice(
        [0] * 12 + [-0.000001, -0.25, -31, -60, -60.5, 60, 61, -86400, 90000]
    )
    timestamp = rng.choice(
        [format_timestamp(arrival_s + clock_skew_s)] * 30 + ["1969-12-31T23:59:58.5"]
    )
    row = {name: round(rng.uniform(0, 110), 2) for name in schemas.NUMERIC_FIELDS}
    return _inject_nulls(
        rng,
        row
        | {
            "timestamp": timestamp if rng.random() < 0.9 else rng.choice(INVALID_TIMES),
            "instance_id": rng.choice(NODE_NAMES),
            "gpu_model": rng.choice(GPU_MODELS),
            "vram_total_gb": rng.choice([24.0, 48.0, 96.0, 0.0]),
            "vram_usage_percent": _generate_percent(rng),
            "kv_cache_hit_rate": rng.choice([0.6, 0.8, 0.5005, 0.801, 1.25, -1.0]),
            "kv_cache_evictions": rng.choice([0, 0, 0, 1, 7, -1]),
            "request_queue_len": rng.randint(-1, 30),
            "active_requests": rng.randint(0, 20),
            "requests_completed": rng.choice([3, 20, 2147483647]),
            "ttft_ms": _generate_ttft(rng),
            "throughput_tokens_s": rng.randint(200, 3000),
        },
    )


def _generate_arrival_times(rng, count):
    arrival_s = 0
    for _ in range(count):
        arrival_s += rng.choice([0] * 30 + [0.5] * 40 + [1] * 20 + [5, 30, 60, 61])
        yield arrival_s


def _generate_telemetry(rng, count):
    rows = []
    for file_id, arrival_s in zip(
        rng.sample(range(10 * count), count), _generate_arrival_times(rng, count)
    ):
        is_resend = rows and rng.random() < 0.05
        fields = rng.choice(rows) if is_resend else _generate_reading(rng, arrival_s)
        num_copies = rng.choice([1] * 15 + [2, 9])
        rows += [
            fields | {"file_id": file_id, "arrived_at": at(arrival_s)}
        ] * num_copies
    rng.shuffle(rows)
    return rows


def _generate_log_body(rng, arrival_s):
    record = _generate_reading(rng, arrival_s)
    text = json.dumps(record)
    other_text = json.dumps(_generate_reading(rng, arrival_s), ensure_ascii=False)
    mistyped_fields = {
        "ttft_ms": "217.5",
        "tpot_ms": "NaN",
        "kv_cache_evictions": 3.0,
        "active_requests": 2**31,
        "throughput_tokens_s": 2**63,
        "gpu_compute_util": [61.5, {"instance_id": "inner"}],
        "vram_total_gb": True,
        "cpu_ram_used_gb": 64,
    }
    edge_cases = [
        json.dumps(record, indent=2),
        json.dumps(record | mistyped_fields),
        json.dumps(
            record | {"TTFT_ms": 1, "peer": {"instance_id": "sidecar"}, "": None}
        ),
        text[: len(text) // 2],
        f"\n\t {text} \r\n",
        f"{text} and more",
        f"{text}{other_text}",
        f"{text},{other_text}",
        f"{text}] {other_text}",
        f"{text}\r\n \n{other_text}\n{other_text}\n",
        f"{text}\n{other_text[:-1]}",
        f"{text}\n{other_text}{other_text}",
        rng.choice(MALFORMED_BODIES),
        rng.choice(MALFORMED_BODIES),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.6 else text


def _generate_raw_logs(rng, count):
    return [
        {
            "file_path": f"site/log_{file_number}.json",
            "arrived_at": at(arrival_s),
            "body": _generate_log_body(rng, arrival_s),
        }
        for file_number, arrival_s in zip(
            rng.sample(range(count), count), _generate_arrival_times(rng, count)
        )
    ]


def _history(rng, count):
    rows = []
    names = [name for name in NODE_NAMES if len(name) <= 50]
    for index, arrival_s in enumerate(_generate_arrival_times(rng, count)):
        timestamp = format_timestamp(
            arrival_s + 86400 * (index // 300) - rng.choice([0] * 9 + [60])
        )
        measures = {
            "gpu_model": rng.choice(GPU_MODELS),
            "avg_throughput": rng.choice(
                [999.5, 2500.0, round(rng.uniform(200, 3000), 2)]
            ),
            "peak_vram_usage": _generate_percent(rng),
            "avg_vram_usage": _generate_percent(rng),
            "avg_pipeline_latency": rng.choice([1.0, 1.01]),
            "avg_ttft_ms": _generate_ttft(rng),
            "avg_kv_hit_rate": rng.choice([0.6, 0.8, 0.5005, 0.999]),
            "kv_evictions_in_batch": rng.choice([0, 0, 4, 2147483647]),
            "avg_gpu_util": _generate_percent(rng),
            "requests_completed": rng.randint(0, 200),
            "last_update_time": (
                timestamp if rng.random() < 0.9 else rng.choice(INVALID_TIMES)
            ),
        }
        new_row = _inject_nulls(rng, measures) | {"instance_id": rng.choice(names)}
        row = rng.choice(rows[-3:]) if rows and rng.random() < 0.08 else new_row
        rows.append(row | {"id": 3 * index + 10**9 * (index // 200)})
    rows.append({"id": 1, "instance_id": "vLLM-Node-without-values"})
    rng.shuffle(rows)
    return rows


def _generate_inventory(rng):
    gpu_specs = {"gpu": "QX70", "vram_total": 48.0}
    return [
        _inject_nulls(rng, gpu_specs | {"base_load": rng.choice([0.7, 0.8, 0.57005])})
        | {"id": name}
        for name in [
            POOL_NODE,
            "vLLM-Node-01",
            "vLLM-Node-",
            " ",
            "",
            "vLLM-Node-retired",
        ]
    ]


def _generate_requests(rng, count):
    return [
        {
            "request_id": request_id,
            "requested_at": at(rng.randint(-5, 900) + 86400 * rng.randint(0, 2)),
            "instance_id": rng.choice([*NODE_NAMES, None, "vLLM-Node-%"]),
            "row_limit": rng.choice([None, -1, 0, 1, 20, 60, 2147483647]),
        }
        for request_id in range(count)
    ]
