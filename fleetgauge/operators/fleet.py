"""Fleet-wide aggregations over time and by GPU model."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import exact, health
from fleetgauge.functions.text import non_empty
from fleetgauge.functions.times import seconds, slot_start
from fleetgauge.operators.readings import (
    filter_named_nodes,
    deduplicate_by_file,
    filter_timestamped_readings,
)
from fleetgauge.operators.retention import with_day
from fleetgauge.plans.picks import with_row_number
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import join_lookup
from fleetgauge.plans.totals import Totals

SLOWEST_NODES = 5
PRESSURE_STEP = 5

# An incident window needs both a minimum count and share (1/N) of reporting nodes to be overloaded.
INCIDENT_WINDOW_SECONDS = 30
INCIDENT_MIN_NODES = 3
INCIDENT_NODES_ONE_IN = 3

CORRELATED_METRICS = (
    "gpu_compute_util",
    "kv_cache_evictions",
    "kv_cache_hit_rate",
    "pcie_util_percent",
    "request_queue_len",
    "throughput_tokens_s",
    "ttft_ms",
    "vram_usage_percent",
)

MINUTE_FIELDS = (
    "throughput_tokens_s",
    "ttft_ms",
    "vram_usage_percent",
    "kv_cache_evictions",
)
MINUTE_TOTALS = Totals(
    counts={"readings": "true"},
    sums={"kv_evictions": "kv_cache_evictions"},
    decimals={"throughput_total": "throughput_tokens_s", "ttft_total": "ttft_ms"},
    highest={"peak_vram_usage": "vram_usage_percent"},
)

_COMPARED_METRICS = ("avg_throughput", "avg_ttft_ms", "avg_kv_hit_rate", "avg_gpu_util")
_MODEL_TOTALS = Totals(
    counts={
        "record_count": "true",
        "overloaded": health.OVERLOADED,
        "evicting": health.EVICTING,
    },
    decimals={column: column for column in _COMPARED_METRICS},
)


def with_minute_start(telemetry: DataFrame) -> DataFrame:
    """Keep timestamped readings and add ``minute_start``, the event time truncated to the minute."""
    return filter_timestamped_readings(telemetry).withColumn(
        "minute_start", slot_start("reading_at", 60)
    )


def build_timeline(telemetry: DataFrame) -> DataFrame:
    """Aggregate reporting and overloaded nodes, total throughput, latency and evictions per minute."""
    keys = ["minute_start", "instance_id"]
    readings = deduplicate_by_file(
        with_minute_start(telemetry), *keys, *MINUTE_FIELDS, "requests_completed"
    )
    node_totals = MINUTE_TOTALS.of(
        readings, *keys, requests_completed=F.sum("requests_completed")
    )
    fleet_totals = MINUTE_TOTALS.merge(
        node_totals,
        "minute_start",
        nodes=F.count("*"),
        overloaded_nodes=F.expr(f"count_if({health.OVERLOADED})"),
        fleet_throughput=F.sum(exact.mean_from_totals("throughput_total")),
        requests_completed=F.sum("requests_completed"),
    )
    return fleet_totals.select(
        "minute_start",
        "readings",
        "nodes",
        "overloaded_nodes",
        "fleet_throughput",
        exact.mean_from_totals("ttft_total").alias("avg_ttft_ms"),
        "peak_vram_usage",
        "kv_evictions",
        "requests_completed",
    )


def detect_overload_incidents(
    telemetry: DataFrame, window_s: int = INCIDENT_WINDOW_SECONDS
) -> DataFrame:
    """Group consecutive windows that meet the fleet overload thresholds into incidents."""
    node_windows = materialize(
        filter_timestamped_readings(telemetry)
        .groupBy(
            slot_start("reading_at", window_s).alias("window_start"), "instance_id"
        )
        .agg(F.expr(f"max(vram_usage_percent) > {policy.VRAM_OVERLOAD} AS overloaded"))
    )
    incident_windows = (
        node_windows.groupBy("window_start")
        .agg(F.count("*").alias("reporting"), F.count_if("overloaded").alias("strain"))
        .filter(
            f"strain >= {INCIDENT_MIN_NODES} AND {INCIDENT_NODES_ONE_IN} * strain >= reporting"
        )
    )
    # Gaps and islands: start time minus row number * duration is constant for consecutive windows.
    incident_key = F.expr(f"window_start - {seconds(window_s)} * position")
    incident_windows = with_row_number(incident_windows, ["window_start"]).withColumn(
        "incident", incident_key
    )
    return (
        join_lookup(
            node_windows.filter("overloaded"), incident_windows, ["window_start"]
        )
        .groupBy("incident")
        .agg(
            F.min("window_start").alias("started_at"),
            F.expr(f"max(window_start) + {seconds(window_s)} AS ended_at"),
            F.expr("max(position) - min(position) + 1 AS windows"),
            F.max("strain").alias("peak_overloaded_nodes"),
            F.count_distinct("instance_id").alias("affected_nodes"),
        )
        .drop("incident")
    )


def find_slowest_nodes(telemetry: DataFrame, top_n: int = SLOWEST_NODES) -> DataFrame:
    """Return the ``top_n`` nodes with the highest mean time to first token in each minute."""
    keys = ["minute_start", "instance_id"]
    readings = deduplicate_by_file(
        with_minute_start(telemetry.filter("ttft_ms IS NOT NULL")), *keys, "ttft_ms"
    )
    node_latencies = readings.groupBy(*keys).agg(
        exact.decimal_mean("ttft_ms", 2).alias("avg_ttft_ms"),
        F.count("*").alias("readings"),
    )
    # Spark pushes the limit down to each map task, so no single task receives all of a minute's nodes.
    rank_window = Window.partitionBy("minute_start").orderBy(
        F.desc("avg_ttft_ms"), "instance_id"
    )
    return node_latencies.select(
        "minute_start",
        F.row_number().over(rank_window).alias("position"),
        "instance_id",
        "avg_ttft_ms",
        "readings",
    ).filter(F.col("position") <= top_n)


def summarize_host_resources(telemetry: DataFrame) -> DataFrame:
    """Summarize per-node metrics not stored in history: queue, time per token, PCIe and memory."""
    readings = deduplicate_by_file(
        filter_named_nodes(telemetry).withColumn(
            "used_gb", F.expr("vram_total_gb * vram_usage_percent / 100")
        ),
        "instance_id",
        "request_queue_len",
        "active_requests",
        "tpot_ms",
        "pcie_bandwidth_gbps",
        "pcie_util_percent",
        "cpu_ram_used_gb",
        "used_gb",
    )
    return readings.groupBy("instance_id").agg(
        F.count("*").alias("readings"),
        F.avg("request_queue_len").alias("avg_queue_len"),
        F.max("request_queue_len").alias("max_queue_len"),
        F.avg("active_requests").alias("avg_active_requests"),
        F.avg("tpot_ms").alias("avg_tpot_ms"),
        F.avg("pcie_bandwidth_gbps").alias("avg_pcie_bandwidth_gbps"),
        F.avg("pcie_util_percent").alias("avg_pcie_util_percent"),
        F.max("cpu_ram_used_gb").alias("max_cpu_ram_used_gb"),
        F.avg("used_gb").alias("avg_vram_used_gb"),
    )


def build_model_rollup(history: DataFrame) -> DataFrame:
    """Aggregate by GPU model and day, with subtotals per model and per day and a grand total.

    Rows are pre-aggregated per node so that the cube does not expand every history row.
    """
    node_totals = _MODEL_TOTALS.of(with_day(history), "gpu_model", "day", "instance_id")
    cube = node_totals.cube("gpu_model", "day").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'model_day', 'model', 'day', 'total') AS level"
        ),
        F.expr("count(DISTINCT nullif(instance_id, '')) AS nodes"),
        *_MODEL_TOTALS.merged(),
    )
    return cube.select(
        "level",
        "gpu_model",
        "day",
        "record_count",
        "nodes",
        *[exact.mean_from_totals(column).alias(column) for column in _COMPARED_METRICS],
        F.expr("overloaded / record_count AS overload_share"),
        F.expr("evicting / record_count AS eviction_share"),
    )


def compute_pressure_curve(
    telemetry: DataFrame, bucket_width: int = PRESSURE_STEP
) -> DataFrame:
    """Aggregate cache, queue, latency and throughput metrics by GPU model and VRAM usage bucket."""
    bucket = F.expr(
        f"int(least(floor(vram_usage_percent), 99) div {bucket_width} * {bucket_width})"
    )
    readings = deduplicate_by_file(
        telemetry.filter("vram_usage_percent BETWEEN 0 AND 100").withColumn(
            "vram_bucket", bucket
        ),
        "gpu_model",
        "vram_bucket",
        "kv_cache_evictions",
        "kv_cache_hit_rate",
        "request_queue_len",
        "ttft_ms",
        "throughput_tokens_s",
    )
    return readings.groupBy("gpu_model", "vram_bucket").agg(
        F.count("*").alias("readings"),
        F.expr("count_if(kv_cache_evictions > 0) / count(*) AS eviction_share"),
        F.avg("kv_cache_hit_rate").alias("avg_kv_hit_rate"),
        F.avg("request_queue_len").alias("avg_queue_len"),
        F.avg("ttft_ms").alias("avg_ttft_ms"),
        F.avg("throughput_tokens_s").alias("avg_throughput"),
    )


def compute_correlations(telemetry: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per GPU model, over rows where both metrics are non-null."""
    metric_pairs = list(combinations(CORRELATED_METRICS, 2))
    pair_structs = [
        F.expr(f"""struct({pair_index} AS pair,
                       IF({b} IS NULL, NULL, double({a})) AS a,
                       IF({a} IS NULL, NULL, double({b})) AS b)""")
        for pair_index, (a, b) in enumerate(metric_pairs)
    ]
    # Detect constant metrics by min and max, since their computed variance may not be exactly 0.
    pearson = """IF(min(a) < max(a) AND min(b) < max(b),
                    try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)"""
    metric_a, metric_b = (
        F.lit(list(names))[F.col("pair")] for names in zip(*metric_pairs)
    )
    return (
        deduplicate_by_file(
            telemetry.filter(non_empty("gpu_model")), "gpu_model", *CORRELATED_METRICS
        )
        .select("gpu_model", F.inline(F.array(*pair_structs)))
        .groupBy("gpu_model", "pair")
        .agg(F.count("a").alias("pairs"), F.expr(pearson).alias("correlation"))
        .select(
            "gpu_model",
            metric_a.alias("metric_a"),
            metric_b.alias("metric_b"),
            "pairs",
            "correlation",
        )
    )
