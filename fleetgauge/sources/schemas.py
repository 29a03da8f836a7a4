"""Table schemas shared across jobs, as mappings of column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# The 18 fields of the JSON record that a node sends.
READING = {
    "timestamp": "string",
    "instance_id": "string",
    "gpu_model": "string",
    "vram_total_gb": "double",
    "vram_usage_percent": "double",
    "kv_cache_hit_rate": "double",
    "kv_cache_evictions": "int",
    "request_queue_len": "int",
    "active_requests": "int",
    "requests_completed": "int",
    "ttft_ms": "double",
    "tpot_ms": "double",
    "throughput_tokens_s": "bigint",
    "pcie_bandwidth_gbps": "double",
    "pcie_util_percent": "double",
    "cpu_ram_used_gb": "double",
    "gpu_compute_util": "double",
    "cpu_gpu_pipeline_latency_ms": "double",
}
TEXT_FIELDS = [name for name, dtype in READING.items() if dtype == "string"]
NUMERIC_FIELDS = [name for name, dtype in READING.items() if dtype != "string"]

# The ten measures computed per node and GPU model in each batch.
MEASURES = {
    "avg_throughput": "double",
    "peak_vram_usage": "double",
    "avg_vram_usage": "double",
    "avg_pipeline_latency": "double",
    "avg_ttft_ms": "double",
    "avg_kv_hit_rate": "double",
    "kv_evictions_in_batch": "bigint",
    "avg_gpu_util": "double",
    "requests_completed": "bigint",
    "last_update_time": "string",
}

# Summary metrics over a node's full history.
SUMMARY = {
    "instance_id": "string",
    "gpu_model": "string",
    "total_tokens": "bigint",
    "avg_throughput": "double",
    "vram_exceed_count": "bigint",
    "vram_high_duration_min": "double",
    "peak_vram_usage": "double",
    "avg_vram_usage": "double",
    "kv_eviction_count": "bigint",
    "total_kv_evictions": "bigint",
    "avg_kv_hit_rate": "double",
    "idle_duration_min": "double",
    "avg_ttft_ms": "double",
    "max_ttft_ms": "double",
    "avg_pipeline_latency": "double",
    "avg_gpu_util": "double",
    "total_requests_completed": "bigint",
    "record_count": "bigint",
    "data_start": "string",
    "data_end": "string",
    "health_score": "double",
}

NODE_AND_MODEL = {"instance_id": "string", "gpu_model": "string"}
LANDED_FILE = {"file_path": "string", "arrived_at": "timestamp_ntz"}

# Tables updated by streams are partitioned by period to limit how much each update rewrites.
PERIOD = {"period": "string"}

RAW_LOGS = LANDED_FILE | {"body": "string"}
QUARANTINED_FILES = LANDED_FILE | {"reason": "string", "body": "string"}
TELEMETRY = {"file_id": "bigint", "arrived_at": "timestamp_ntz"} | READING
REJECTED_TELEMETRY = TELEMETRY | {"reason": "string"}
HISTORY = {"id": "bigint"} | NODE_AND_MODEL | MEASURES
BATCH_HISTORY = (
    {"id": "bigint", "batch_start": "timestamp_ntz"} | NODE_AND_MODEL | MEASURES
)
EXPORTED_HISTORY = HISTORY | {"kv_evictions_in_batch": "int"}
INVENTORY = {
    "id": "string",
    "gpu": "string",
    "vram_total": "double",
    "base_load": "double",
}
HISTORY_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "instance_id": "string",
    "row_limit": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_schema(df: DataFrame) -> Schema:
    """Return a DataFrame's schema as a mapping of column name to type."""
    return dict(df.dtypes)
