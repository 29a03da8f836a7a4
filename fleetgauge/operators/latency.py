"""Time-to-first-token analysis: percentiles, peer outliers, spikes and robust baselines."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions import exact
from fleetgauge.functions.text import non_empty
from fleetgauge.operators.readings import (
    NODE_KEY,
    order_by_event_time,
    filter_named_nodes,
    deduplicate_by_file,
)
from fleetgauge.plans.picks import (
    compute_medians,
    percentile_rank_sql,
    get_values_at_ranks,
)
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import HotKeys, join_lookup, key_hash

LATENCY_METRICS = ["ttft_ms", "tpot_ms", "cpu_gpu_pipeline_latency_ms"]
PERCENTILES = (50, 95, 99)

MIN_PEERS = 5
OUTLIER_DEVIATIONS = 5

SPIKE_BASELINE_READINGS = 30
SPIKE_DEVIATIONS = 4

CLIP_DEVIATIONS = 3
MAX_CLIP_PASSES = 10

# Prevents floating-point error from pushing a value that is exactly on a threshold over it.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-11
_CLIP_DEVIATIONS_SQL = f"{CLIP_DEVIATIONS * _BOUNDARY_TOLERANCE_FACTOR!r}D"


def compute_percentiles(telemetry: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of each latency metric per GPU model."""
    latencies = (
        deduplicate_by_file(telemetry, "gpu_model", *LATENCY_METRICS)
        .unpivot("gpu_model", LATENCY_METRICS, "metric", "value")
        .filter("value >= 0")
    )
    ranks = {
        f"p{percentile}": percentile_rank_sql(percentile) for percentile in PERCENTILES
    }
    return get_values_at_ranks(
        latencies,
        ["gpu_model", "metric"],
        "value",
        ranks | {"max_value": "value_count"},
    )


def detect_peer_outliers(history: DataFrame) -> DataFrame:
    """Flag nodes with a high mean TTFT for their GPU model, using the median absolute deviation."""
    model_key = ["gpu_model"]
    # Scale to whole hundredths so that medians and deviations have no floating-point error.
    nodes = materialize(
        filter_named_nodes(history)
        .filter(non_empty("gpu_model") & F.col("avg_ttft_ms").isNotNull())
        .groupBy("gpu_model", "instance_id")
        .agg(exact.decimal_mean("avg_ttft_ms", 2).alias("avg_ttft_ms"))
        .withColumn("hundredths", F.expr("rint(avg_ttft_ms * 100)"))
    )
    peer_medians = compute_medians(nodes, model_key, "hundredths").toDF(
        "gpu_model", "peers", "centre"
    )
    nodes = join_lookup(nodes, peer_medians, model_key).withColumn(
        "distance", F.expr("abs(hundredths - centre)")
    )
    peer_mads = compute_medians(nodes, model_key, "distance").selectExpr(
        "gpu_model", "median AS spread"
    )
    return join_lookup(nodes, peer_mads, model_key).selectExpr(
        "gpu_model",
        "instance_id",
        "avg_ttft_ms",
        "peers",
        "centre / 100 AS peer_median",
        "spread / 100 AS peer_mad",
        f"peers >= {MIN_PEERS} AND hundredths - centre > {OUTLIER_DEVIATIONS} * spread"
        " AS is_outlier",
    )


def detect_spikes(
    telemetry: DataFrame,
    baseline_size: int = SPIKE_BASELINE_READINGS,
    z_threshold: float = SPIKE_DEVIATIONS,
) -> DataFrame:
    """Return readings whose TTFT z-score exceeds ``z_threshold``.

    Each reading is scored against the node's previous ``baseline_size`` readings.
    """
    readings, order = order_by_event_time(telemetry.filter("ttft_ms > 0"), "ttft_ms")

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline_size, -1)
        return {
            "has_baseline": F.lag("ttft_ms", baseline_size).over(window).isNotNull(),
            "baseline_mean": F.avg("ttft_ms").over(baseline_window),
            "baseline_stddev": F.stddev_samp("ttft_ms").over(baseline_window),
        }

    return (
        order.nearby(readings, build_baseline_columns, before=baseline_size)
        .withColumn(
            "z_score", F.expr("try_divide(ttft_ms - baseline_mean, baseline_stddev)")
        )
        .filter(
            F.col("has_baseline")
            & (F.col("z_score") > z_threshold * _BOUNDARY_TOLERANCE_FACTOR)
        )
        .select(*readings.columns, "baseline_mean", "baseline_stddev", "z_score")
    )


def compute_robust_baseline(telemetry: DataFrame) -> DataFrame:
    """Compute each node's TTFT mean and standard deviation after iterative sigma clipping.

    Nodes that fit in one task run all passes after a single shuffle. Rows of hot nodes stay
    distributed, and each pass aggregates them and broadcasts one row per hot node.
    """
    valid_rows = filter_named_nodes(telemetry).filter("ttft_ms > 0")
    hot_keys = HotKeys.find(valid_rows, NODE_KEY)
    readings = deduplicate_by_file(valid_rows, "instance_id", "ttft_ms").drop("file_id")
    baselines = _clip_by_windows(readings.filter(~hot_keys.matches))
    if hot_keys:
        return baselines.union(
            _clip_by_joins(materialize(readings.filter(hot_keys.matches)))
        )
    return baselines


def _clip_by_windows(readings: DataFrame) -> DataFrame:
    """Sigma-clip with window functions.

    Each pass nulls ``ttft_ms`` in outlier rows and records the pass number in ``discarded_in``.
    """
    node_window = Window.partitionBy("hash", *NODE_KEY)
    moments = {
        "mean": F.avg("ttft_ms").over(node_window),
        "spread": F.stddev_pop("ttft_ms").over(node_window),
    }
    is_outlier = f"spread > 0 AND abs(ttft_ms - mean) > {_CLIP_DEVIATIONS_SQL} * spread"
    readings = readings.withColumns(
        {"hash": key_hash(NODE_KEY), "discarded_in": F.lit(0)}
    )
    for pass_number in range(1, MAX_CLIP_PASSES + 1):
        readings = readings.withColumns(moments).selectExpr(
            "hash",
            *NODE_KEY,
            f"IF({is_outlier}, NULL, ttft_ms) AS ttft_ms",
            f"IF({is_outlier}, {pass_number}, discarded_in) AS discarded_in",
        )
    return readings.groupBy(*NODE_KEY).agg(
        F.count("*").alias("value_count"),
        F.count("ttft_ms").alias("kept_count"),
        F.max("discarded_in").alias("rounds"),
        *_baseline_aggregates(),
    )


def _clip_by_joins(readings: DataFrame) -> DataFrame:
    """Sigma-clip with broadcast joins.

    A node's retained values always form an interval, so each pass only broadcasts its bounds.
    """
    pass_stats, inliers = [], readings
    for _ in range(MAX_CLIP_PASSES + 1):
        range_aggs = [F.min("ttft_ms").alias("low"), F.max("ttft_ms").alias("high")]
        node_stats = inliers.groupBy(*NODE_KEY).agg(
            F.count("*").alias("size"), *range_aggs, *_baseline_aggregates()
        )
        pass_stats.append(materialize(node_stats))
        max_deviation = f"IF(low < high, {_CLIP_DEVIATIONS_SQL} * spread_ms, NULL)"
        bounds = pass_stats[-1].selectExpr(
            *NODE_KEY,
            f"greatest(low, baseline_ms - {max_deviation}) AS low",
            f"least(high, baseline_ms + {max_deviation}) AS high",
            f"greatest(high - baseline_ms, baseline_ms - low) > {max_deviation} AS narrowed",
        )
        if bounds.filter("narrowed").isEmpty():
            break
        inliers = readings.join(F.broadcast(bounds), NODE_KEY).filter(
            "ttft_ms BETWEEN low AND high"
        )
    return (
        reduce(DataFrame.union, pass_stats)
        .groupBy(*NODE_KEY)
        .agg(
            F.max("size").alias("value_count"),
            F.min("size").alias("kept_count"),
            F.expr("int(count(DISTINCT size)) - 1 AS rounds"),
            F.min_by("baseline_ms", "size").alias("baseline_ms"),
            F.min_by("spread_ms", "size").alias("spread_ms"),
        )
    )


def _baseline_aggregates() -> list[Column]:
    return [
        F.avg("ttft_ms").alias("baseline_ms"),
        F.expr("IF(min(ttft_ms) = max(ttft_ms), 0, stddev_pop(ttft_ms)) AS spread_ms"),
    ]
