"""Approximate aggregations using sketches and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import health
from fleetgauge.functions.times import slot_start
from fleetgauge.operators.latency import PERCENTILES
from fleetgauge.operators.readings import (
    NODE_KEY,
    filter_named_nodes,
    deduplicate_by_file,
    with_parsed_timestamp,
)
from fleetgauge.plans.picks import get_last_rows

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Distinct-count sketches have 2^14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14

HEAVY_HITTER_ONE_IN = 1000
SAMPLE_SIZE = 20


def estimate_ttft_percentiles(
    telemetry: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate each node's median and tail time to first token with mergeable quantile sketches."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        filter_named_nodes(telemetry)
        .filter("ttft_ms >= 0")
        .groupBy("instance_id")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("ttft_ms", quantiles, accuracy).alias("estimates"),
        )
        .selectExpr(
            "instance_id",
            "value_count",
            *[
                f"estimates[{index}] AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def build_hourly_node_sketches(history: DataFrame) -> DataFrame:
    """Build hourly row counts and HyperLogLog sketches of active and overloaded nodes."""
    overloaded_id = F.when(F.expr(health.OVERLOADED), F.col("instance_id"))
    return (
        with_parsed_timestamp(filter_named_nodes(history), "last_update_time", "at")
        .filter("at IS NOT NULL")
        .groupBy(slot_start("at", 3600).alias("hour_start"))
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg("instance_id", SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(overloaded_id, SKETCH_BITS).alias("overloaded"),
        )
    )


def active_nodes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct node counts per hour, per day and overall by merging hourly sketches."""
    periods = "stack(3, 'hour', hour_start, 'day', day_start, 'total', NULL)"
    return (
        sketches.withColumn("day_start", slot_start("hour_start", 24 * 3600))
        .selectExpr("*", f"{periods} AS (level, period_start)")
        .groupBy("level", "period_start")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_nodes"),
            F.hll_sketch_estimate(F.hll_union_agg("overloaded")).alias(
                "overloaded_nodes"
            ),
        )
    )


def find_eviction_heavy_hitters(
    telemetry: DataFrame, share_denominator: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find nodes that account for at least ``1 / share_denominator`` of the fleet's cache evictions.

    Map-side aggregation reduces the shuffle to one counter per node, which is already small, so
    the reported estimates are exact sums.
    """
    node_totals = (
        filter_named_nodes(telemetry)
        .filter("kv_cache_evictions > 0")
        .groupBy("instance_id")
        .agg(F.sum("kv_cache_evictions").alias("estimated_evictions"))
    )
    fleet_total = node_totals.agg(F.sum("estimated_evictions")).scalar()
    is_heavy_hitter = (
        f"estimated_evictions > (fleet_evictions - 1) div {share_denominator}"
    )
    return node_totals.withColumn("fleet_evictions", fleet_total).filter(
        is_heavy_hitter
    )


def sample_readings(
    telemetry: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` readings per node, with inverse-probability weights.

    Selection uses a hash of the file id, so the sample is deterministic regardless of row order.
    """
    output_cols = ["file_id", "timestamp", "vram_usage_percent", "ttft_ms"]
    readings = deduplicate_by_file(
        filter_named_nodes(telemetry), "instance_id", *output_cols[1:]
    )
    populations = readings.groupBy("instance_id").agg(F.count("*").alias("population"))
    hashed = readings.withColumn("draw", F.xxhash64("file_id", F.lit(seed)))
    return (
        get_last_rows(hashed, NODE_KEY, ["draw", "file_id"], sample_size)
        .join(populations, NODE_KEY)
        .select(
            "instance_id",
            F.row_number()
            .over(Window.partitionBy(*NODE_KEY).orderBy("file_id"))
            .alias("pick_no"),
            "population",
            F.expr(f"population / least(population, {sample_size}) AS weight"),
            *output_cols,
        )
    )
