"""Per-node time series queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import alerts, drift, latency, series
from fleetgauge.sources import catalog


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative memory alert thresholds against the history.

    Returns one row per threshold from 80 to 100 percent, with the alerts it would have raised, the
    nodes affected and the minutes spent alerting. Helps choose a threshold that avoids alert
    fatigue.
    """
    return alerts.sweep_thresholds(catalog.history(spark, data_dir))


def pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive overloaded, evicting or idle batches into episodes.

    The summary only counts these batches. This returns one row per node and episode, with its
    start, end and peak. A gap of more than a minute ends an episode.
    """
    return alerts.detect_episodes(catalog.history(spark, data_dir))


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the minute before each crossing of the critical memory threshold.

    Returns one row per reading at which a node reaches 95 percent from below, with its memory
    usage, queue, latency and evictions over the preceding 60 seconds. Shows whether an overflow
    could have been anticipated.
    """
    return alerts.summarize_pre_onset_windows(catalog.telemetry(spark, data_dir))


def time_weighted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted totals of tokens served and seconds overloaded or idle.

    The summary sums rates and counts rows, which assumes evenly spaced readings. Here each reading
    is weighted by the time until the node's next one, capped at five seconds. Returns one row per
    node.
    """
    return series.compute_time_weighted_usage(catalog.telemetry(spark, data_dir))


def node_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each node's reporting outages and availability.

    An outage is a gap of more than 30 seconds between readings. Returns one row per node, covering
    its first to its last reading. Readings whose event time is more than a day from their arrival
    time are attributed to clock skew and ignored.
    """
    return series.availability(catalog.telemetry(spark, data_dir))


def series_resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node's readings to five-second intervals with forward fill.

    Each timestamp gets the node's latest reading and its age, provided it is under a minute old.
    Longer gaps are left unfilled. Aligned timestamps allow comparing and aggregating across nodes.
    """
    return series.resample(catalog.telemetry(spark, data_dir))


def chart_downsample(
    spark: SparkSession, data_dir: str, points: int = series.CHART_POINTS
) -> DataFrame:
    """Downsample each node's full history to at most ``points`` chart points.

    Each point represents an equal-sized bucket of rows and keeps the minimum and maximum memory
    peak, so spikes are not averaged out.
    """
    return series.downsample(catalog.history(spark, data_dir), points)


def vram_smoothed_trend(
    spark: SparkSession, data_dir: str, weight: float = series.SMOOTHING
) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) of each node's memory usage.

    Returns one row per history row with a named node and a non-null value. To smooth out noise,
    the current value is weighted by ``weight`` and the previous average by ``1 - weight``.
    """
    return series.smoothed_vram(catalog.history(spark, data_dir), weight)


def ttft_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in time to first token (TTFT) using a rolling z-score.

    Returns one row per reading more than four standard deviations above the mean of the node's
    previous 30 readings. A per-node baseline works for both fast and slow hardware.
    """
    return latency.detect_spikes(catalog.telemetry(spark, data_dir))


def ttft_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained TTFT drift on each node using a cumulative sum (CUSUM).

    TTFT in excess of 200 ms adds to the sum, and faster batches reduce it. Emits one row each time
    the sum passes 3,000 ms, then resets it to zero. This catches slowdowns too small to register
    as spikes.
    """
    return drift.detect_drift_alarms(catalog.history(spark, data_dir))


def ttft_robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's baseline TTFT and spread using iterative sigma clipping.

    Values more than three standard deviations from the mean are discarded for up to ten
    iterations. Returns one row per node with statistics of the remaining values, for setting
    thresholds that are not inflated by spikes.
    """
    return latency.compute_robust_baseline(catalog.telemetry(spark, data_dir))
