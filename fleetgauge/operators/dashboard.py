"""Queries for the live dashboard: overview, alerts, trend charts and gauges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.health import vram_severity
from fleetgauge.functions.text import (
    DASH,
    format_fixed,
    default_if_empty,
    format_percent,
)
from fleetgauge.functions.times import format_time_of_day
from fleetgauge.operators.readings import NODE_KEY, order_by_id, filter_named_nodes
from fleetgauge.operators.serving import get_node_history
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import get_last_row, get_last_rows

# Number of points in the live chart, the detail chart and the per-node buffer.
CHART_SLOTS = 20
DETAIL_POINTS = 60
BUFFER_POINTS = 500

# Full-scale gauge values, in tokens per second and milliseconds respectively.
GAUGE_MAX_THROUGHPUT = 2500
GAUGE_MAX_TTFT_MS = 600

# Message templates for the memory alert.
ALERT_TITLE = "CRITICAL: VRAM Overflow Risk on %s"
ALERT_DETAIL = "Peak VRAM: %s — KV evictions: %d — OOM threshold exceeded. Recommend scaling out immediately."

_SERIES = {
    "throughput": "avg_throughput",
    "vram": "peak_vram_usage",
    "ttft": "avg_ttft_ms",
    "latency": "avg_pipeline_latency",
}
_CHART_SERIES = ("throughput", "vram", "ttft")


def get_latest_rows(history: DataFrame) -> DataFrame:
    """Return the dashboard columns of the latest row for each ``instance_id``."""
    projected = history.drop("avg_vram_usage", "avg_pipeline_latency", "avg_gpu_util")
    return get_last_row(
        projected.drop("requests_completed", "last_update_time"), NODE_KEY, ["id"]
    )


def format_overview(latest: DataFrame) -> DataFrame:
    """Format each history row as display strings for the overview."""
    return latest.select(
        "instance_id",
        default_if_empty("instance_id", policy.UNNAMED_LABEL).alias("name"),
        default_if_empty("gpu_model", DASH).alias("gpu"),
        format_fixed("avg_throughput", 0, missing="NaN").alias("throughput"),
        format_fixed("peak_vram_usage", 1, "%", missing="NaN%").alias("peak_vram"),
        format_percent("avg_kv_hit_rate").alias("kv_hit"),
        format_fixed("avg_ttft_ms", 0).alias("ttft"),
        vram_severity("peak_vram_usage").alias("severity"),
    )


def build_memory_alerts(latest: DataFrame) -> DataFrame:
    """Build an alert for each row of a named node whose unrounded peak VRAM usage is critical."""
    peak = format_fixed("peak_vram_usage", 1, "%")
    evictions = F.coalesce("kv_evictions_in_batch", F.lit(0))
    return (
        filter_named_nodes(latest)
        .filter(f"peak_vram_usage >= {policy.VRAM_CRITICAL}")
        .select(
            "instance_id",
            "peak_vram_usage",
            evictions.alias("kv_evictions"),
            F.format_string(ALERT_TITLE, "instance_id").alias("title"),
            F.format_string(ALERT_DETAIL, peak, evictions).alias("detail"),
        )
    )


def build_detail_trend(
    history: DataFrame, instance_id: str, limit: int = DETAIL_POINTS
) -> DataFrame:
    """Build chart points from one node's latest rows, oldest first."""
    return get_node_history(history, instance_id, limit).select(
        F.col("position").cast("int"),
        "id",
        format_time_of_day("last_update_time").alias("time_label"),
        *_series_columns(*_CHART_SERIES),
    )


def build_trend_buffer(history: DataFrame, points: int = BUFFER_POINTS) -> DataFrame:
    """Return each node's latest trend points after dropping consecutive duplicate update times."""
    deduped, order = _drop_repeated_updates(history)
    # Unsplit nodes are already sorted. Hot nodes are split, so prune their rows before merging them.
    latest = (
        get_last_rows(deduped, NODE_KEY, ["id"], points)
        if order.hot
        else order.last(deduped, points)
    )
    return latest.select(
        "instance_id",
        F.col("position").cast("int"),
        "id",
        "last_update_time",
        *_series_columns(*_SERIES),
    )


def compute_gauges(history: DataFrame) -> DataFrame:
    """Compute rounded stat card values and gauge percentages from each node's latest trend point."""
    deduped, _ = _drop_repeated_updates(history)
    latest = get_last_row(
        deduped.select("instance_id", "id", *_series_columns(*_CHART_SERIES)),
        NODE_KEY,
        ["id"],
    )
    return latest.selectExpr(
        "instance_id",
        "id",
        "round(throughput) AS throughput",
        "round(vram, 1) AS vram",
        "round(ttft) AS ttft",
        f"least(100 * round(throughput) / {GAUGE_MAX_THROUGHPUT}, 100) AS throughput_gauge",
        f"least(100 * round(ttft) / {GAUGE_MAX_TTFT_MS}, 100) AS ttft_gauge",
    )


def build_initial_charts(history: DataFrame, slots: int = CHART_SLOTS) -> DataFrame:
    """Take each named node's latest rows, drop repeated updates and left-pad to ``slots`` points."""
    columns = [
        "id",
        "instance_id",
        "last_update_time",
        *_series_columns(*_CHART_SERIES),
    ]
    point = F.struct("id", "last_update_time", *_CHART_SERIES)
    latest_points = (
        get_last_rows(
            filter_named_nodes(history).select(*columns), NODE_KEY, ["id"], slots
        )
        .groupBy("instance_id")
        .agg(F.sort_array(F.collect_list(point)).alias("taken"))
    )

    def is_new_point(row: Column, index: Column) -> Column:
        return _is_new_update(
            row["last_update_time"], F.get("taken", index - 1)["last_update_time"]
        )

    padded = (
        latest_points.withColumn("points", F.filter("taken", is_new_point))
        .withColumn("slot", F.expr(f"explode(sequence(1, {slots}))"))
        .withColumn(
            "point", F.expr(f"get(points, slot - 1 - ({slots} - size(points)))")
        )
    )
    return padded.select(
        "instance_id",
        "slot",
        format_time_of_day("point.last_update_time").alias("time_label"),
        *[f"point.{series}" for series in _CHART_SERIES],
        F.size("points").alias("points_shown"),
        F.lit(float(policy.VRAM_CRITICAL)).alias("oom_threshold"),
    )


def _series_columns(*series: str) -> list[Column]:
    return [F.expr(f"coalesce({_SERIES[name]}, 0D) AS {name}") for name in series]


def _is_new_update(update_time: Column, previous_time: Column) -> Column:
    return F.coalesce((update_time == "") | (update_time != previous_time), F.lit(True))


def _drop_repeated_updates(history: DataFrame) -> tuple[DataFrame, SplitOrder]:
    df, order = order_by_id(history, "last_update_time", *_SERIES.values())
    df = order.previous(df, previous_time="last_update_time")
    return (
        df.filter(_is_new_update(F.col("last_update_time"), F.col("previous_time"))),
        order,
    )
