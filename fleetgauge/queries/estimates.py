"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import upkeep
from fleetgauge.operators import estimates
from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.sources import catalog


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's median and tail time to first token (TTFT).

    Returns one row per node, using a quantile sketch to avoid a sort. The relative rank error is
    at most 0.001.
    """
    return estimates.estimate_ttft_percentiles(catalog.telemetry(spark, data_dir))


def approx_active_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of active and overloaded nodes per hour, per day and overall.

    Distinct counts are not additive, but sketches are mergeable. Hourly sketches are stored and
    merged for longer periods without rescanning the history.
    """
    output = output or new_scratch_path(spark, "sketches")
    sketches = upkeep.build_hourly_sketches(catalog.history(spark, data_dir), output)
    return estimates.active_nodes(sketches.read())


def approx_eviction_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes that are heavy hitters for cache evictions.

    Returns one row per node with at least 0.1 percent of all evictions, along with the fleet
    total.
    """
    return estimates.find_eviction_heavy_hitters(catalog.telemetry(spark, data_dir))


def node_reading_sample(
    spark: SparkSession, data_dir: str, size: int = estimates.SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a fixed-size sample of raw readings from each node for inspection.

    Stratifying by node keeps high-volume nodes from dominating the sample. Each row's ``weight``
    is the number of readings it represents. The sample is deterministic for a given ``seed``,
    regardless of input order.
    """
    return estimates.sample_readings(catalog.telemetry(spark, data_dir), size, seed)
