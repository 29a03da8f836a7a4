"""Summary page reports built from the node summary: rankings, cluster totals and the node table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import exact
from fleetgauge.functions.health import cache_band, health_band
from fleetgauge.functions.text import (
    DASH,
    abbreviate_count,
    format_fixed,
    default_if_empty,
    format_percent,
)
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import with_row_number
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import HotKeys

# The columns by which the node table can be sorted.
SORTABLE_COLUMNS = (
    "total_tokens",
    "avg_ttft_ms",
    "vram_exceed_count",
    "vram_high_duration_min",
    "kv_eviction_count",
    "avg_kv_hit_rate",
    "idle_duration_min",
    "avg_gpu_util",
    "health_score",
)

_REPORT_ORDER = ["worst_first", "instance_id"]


def filter_fleet_nodes(
    summary: DataFrame, prefix: str = policy.FLEET_PREFIX
) -> DataFrame:
    """Return nodes whose ``instance_id`` starts with ``prefix`` (case-sensitive)."""
    return summary.filter(F.col("instance_id").startswith(prefix))


def report(summary: DataFrame) -> DataFrame:
    """Return the fleet nodes, numbered from worst to best health."""
    return with_row_number(_materialize_report_rows(summary), _REPORT_ORDER).drop(
        "worst_first"
    )


def rankings(
    summary: DataFrame, columns: Sequence[str] = SORTABLE_COLUMNS
) -> DataFrame:
    """Rank fleet nodes by each column, ascending and descending, breaking ties by report order."""
    if unknown_columns := set(columns) - set(SORTABLE_COLUMNS):
        raise ValueError(f"Cannot sort by {', '.join(sorted(unknown_columns))}")
    value_exprs = [
        F.expr(f"double(coalesce({column}, 0)) AS {column}") for column in columns
    ]
    rows = _materialize_report_rows(summary.select("instance_id", *SORTABLE_COLUMNS))
    rows = rows.unpivot(_REPORT_ORDER, value_exprs, "sort_column", "sort_value")
    rows = rows.withColumn("highest_first", -F.col("sort_value"))
    hot_keys = HotKeys.find(rows, ["sort_column"])
    ranked = rows
    for rank_column, sort_key in [
        ("rank_desc", "highest_first"),
        ("rank_asc", "sort_value"),
    ]:
        ranked = SplitOrder.around(hot_keys, rows, [sort_key, *_REPORT_ORDER]).number(
            ranked, rank_column
        )
    return ranked.select(
        "sort_column", "instance_id", "sort_value", "rank_desc", "rank_asc"
    )


def compute_cluster_totals(summary: DataFrame) -> DataFrame:
    """Return one row of cluster totals, or none if there are no fleet nodes. Nulls count as 0."""
    totals = filter_fleet_nodes(summary).agg(
        F.count("*").alias("nodes"),
        F.expr("sum(coalesce(total_tokens, 0))").alias("total_tokens"),
        F.sum("vram_exceed_count").alias("vram_alerts"),
        F.sum("kv_eviction_count").alias("kv_eviction_batches"),
        exact.decimal_mean("coalesce(avg_ttft_ms, 0)", 0).alias("avg_ttft_ms"),
    )
    return totals.filter("nodes > 0").select(
        "nodes",
        "total_tokens",
        abbreviate_count("total_tokens").alias("total_tokens_text"),
        "vram_alerts",
        "kv_eviction_batches",
        "avg_ttft_ms",
    )


def format_behavior_table(summary: DataFrame) -> DataFrame:
    """Format the report for display, adding cache and health bands."""
    rows = report(summary).fillna(0, ["total_tokens", "avg_ttft_ms", "avg_gpu_util"])
    return rows.select(
        "position",
        "instance_id",
        default_if_empty("gpu_model", DASH).alias("gpu"),
        abbreviate_count("total_tokens").alias("tokens"),
        format_fixed("avg_ttft_ms", 0).alias("ttft"),
        "vram_exceed_count",
        format_fixed("vram_high_duration_min", 1, " min").alias("vram_high"),
        "kv_eviction_count",
        format_percent("avg_kv_hit_rate").alias("kv_hit"),
        cache_band("avg_kv_hit_rate").alias("kv_band"),
        format_fixed("idle_duration_min", 1, " min").alias("idle"),
        format_fixed("avg_gpu_util", 1, "%").alias("gpu_util"),
        format_fixed("health_score", 1).alias("score"),
        health_band("health_score").alias("health_band"),
    )


def _materialize_report_rows(summary: DataFrame) -> DataFrame:
    """Materialize the report rows, as ranking reads them repeatedly and the history is large."""
    return materialize(
        filter_fleet_nodes(summary).withColumn("worst_first", -F.col("health_score"))
    )
