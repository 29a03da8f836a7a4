"""Aggregate readings into history rows of measures per batch, node and GPU model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import exact
from fleetgauge.functions.times import slot_start
from fleetgauge.operators import records
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import with_row_number
from fleetgauge.plans.totals import Totals
from fleetgauge.sources.schemas import LANDED_FILE, MEASURES, NODE_AND_MODEL

BATCH_KEY = ["batch_start", *NODE_AND_MODEL]

# Maps each mean column in the history table to its source field and decimal places.
_MEANS = {
    "avg_throughput": ("throughput_tokens_s", 2),
    "avg_vram_usage": ("vram_usage_percent", 2),
    "avg_pipeline_latency": ("cpu_gpu_pipeline_latency_ms", 2),
    "avg_ttft_ms": ("ttft_ms", 2),
    "avg_kv_hit_rate": ("kv_cache_hit_rate", 3),
    "avg_gpu_util": ("gpu_compute_util", 2),
}

BATCH_TOTALS = Totals(
    counts={"readings": "true"},
    sums={
        "kv_evictions_in_batch": "kv_cache_evictions",
        "requests_completed": "requests_completed",
    },
    decimals={f"{field}_total": field for field, _ in _MEANS.values()},
    highest={"peak_vram_usage": "vram_usage_percent", "last_update_time": "timestamp"},
)
MEASURED_FIELDS = [
    *BATCH_TOTALS.sums.values(),
    *BATCH_TOTALS.decimals.values(),
    "timestamp",
]

# Aggregation state stored with each history row so that new readings can be merged into it.
MERGE_STATE = {"readings": "bigint"} | dict.fromkeys(
    BATCH_TOTALS.decimals, exact.TOTAL_TYPE
)


def with_measures(totals: DataFrame) -> DataFrame:
    """Add rounded measures to ``BATCH_TOTALS`` aggregates. The rows remain mergeable."""
    means = {
        measure: exact.mean_from_totals(f"{field}_total", decimals)
        for measure, (field, decimals) in _MEANS.items()
    }
    return totals.withColumns(
        {**means, "peak_vram_usage": F.round("peak_vram_usage", 2)}
    )


def aggregate_batch_measures(readings: DataFrame, batch_col: str) -> DataFrame:
    """Compute the ``readings`` count and the ten measures per ``batch_col``, node and model."""
    totals = BATCH_TOTALS.of(readings, batch_col, *NODE_AND_MODEL)
    return with_measures(totals).selectExpr(
        batch_col, *NODE_AND_MODEL, "readings", *MEASURES
    )


def with_batch_start(readings: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Add ``batch_start``, the start of the five-second tumbling window containing ``time_col``."""
    return readings.withColumn(
        "batch_start", slot_start(time_col, policy.BATCH_SECONDS)
    )


def aggregate_by_arrival_window(readings: DataFrame) -> DataFrame:
    """Build history rows per five-second arrival window from all rows, including null node ids."""
    return aggregate_batch_measures(with_batch_start(readings), "batch_start")


def aggregate_by_batch_id(parsed: DataFrame) -> DataFrame:
    """Aggregate valid files into history rows per ``batch_id``, each starting at its earliest arrival."""
    valid = parsed.filter("reason IS NULL")
    first_arrival = F.min("arrived_at")
    return with_measures(
        BATCH_TOTALS.of(valid, "batch_id", *NODE_AND_MODEL, batch_start=first_arrival)
    )


def aggregate_backlog_batches(
    files: DataFrame, parsed: DataFrame, files_per_batch: int, first: int = 0
) -> DataFrame:
    """Split the ``parsed`` backlog into fixed-size batches, oldest first, and build history rows.

    Invalid files count toward the batch size but produce no rows. The ordering is planned from
    ``files`` alone, without parsing them.
    """
    order = SplitOrder.fit(files, [], ["arrived_at", "file_path"])
    readings = parsed.select(*LANDED_FILE, "reason", *NODE_AND_MODEL, *MEASURED_FIELDS)
    batch_id = F.expr(f"{first} + (position - 1) div {files_per_batch}")
    return aggregate_by_batch_id(
        order.number(readings, "position").withColumn("batch_id", batch_id)
    )


def to_numbered_batches(history: DataFrame) -> DataFrame:
    """Select the stored measures of numbered batches, exposing the reading count as ``files``."""
    return history.selectExpr(
        "batch_id", *NODE_AND_MODEL, "readings AS files", *MEASURES
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add the ``reason`` a row fails history table validation, or null if it is valid."""
    return df.withColumn("reason", records.refusal(*NODE_AND_MODEL, "last_update_time"))


def with_ids(df: DataFrame, after: int, batch_col: str = "batch_start") -> DataFrame:
    """Assign sequential ids to new history rows in batch order, starting at ``after + 1``."""
    return with_row_number(df, [batch_col, *NODE_AND_MODEL], "id").withColumn(
        "id", F.col("id") + after
    )
