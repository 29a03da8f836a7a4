"""Streaming jobs that replay the stored telemetry in a configurable number of micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.sources import catalog
from fleetgauge.streaming.dedupe import DedupeReadings
from fleetgauge.streaming.event_time import EventWindows, NodeSessions
from fleetgauge.streaming.load import LoadAgainstPlan, OverloadEvictions, SlidingLoad
from fleetgauge.streaming.nodes import (
    AlertTransitions,
    FirstSeenNodes,
    LatestState,
    SilenceAlerts,
)


def stream_event_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Aggregate the batch metrics over five-second event-time windows.

    A reading is counted once if its event time is within a minute of its arrival time. Late, early
    and invalid rows go to a side table, so clock skew on one node never affects another. Returns
    one row per window, node and GPU model.
    """
    job = EventWindows(spark, output or new_scratch_path(spark, "windows"))
    return job.replay(data_dir, micro_batches)


def stream_node_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Group each node's readings into sessions of continuous activity.

    A gap of more than 30 seconds ends a session, and an out-of-order reading can merge two
    sessions. Returns one row per session, including open ones, with its workload metrics.
    """
    job = NodeSessions(spark, output or new_scratch_path(spark, "sessions"))
    return job.replay(data_dir, micro_batches)


def stream_sliding_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Aggregate each node's load over five-minute windows that slide every minute.

    Returns one row per node and arrival-time window. Overload is ``sustained`` if more than
    half of the window's readings are above 90 percent.
    """
    job = SlidingLoad(spark, output or new_scratch_path(spark, "load"))
    return job.replay(data_dir, micro_batches)


def stream_load_vs_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Compare each node's memory usage with its planned load.

    Returns one row per node and minute of arrival. A row is marked ``over`` or ``under`` if its
    mean differs from the inventory's planned load by more than ten percentage points, and
    ``unplanned`` if the node has no planned load.
    """
    inventory = catalog.inventory(spark, data_dir)
    job = LoadAgainstPlan(spark, output or new_scratch_path(spark, "plan"), inventory)
    return job.replay(data_dir, micro_batches)


def stream_overload_evictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Join each overloaded batch to the cache evictions that follow it.

    Returns one row per node and five-second window above 90 percent memory usage, with any
    evictions on that node in the next 30 seconds. This measures the impact of overload.
    """
    job = OverloadEvictions(spark, output or new_scratch_path(spark, "evictions"))
    return job.replay(data_dir, micro_batches)


def stream_dedupe_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Deduplicate reloaded files and resent readings in the stream.

    Among readings that match on all 18 fields, only the first to arrive is kept, no matter how
    late the duplicates are. Rows missing a node or timestamp are deduplicated by file. Returns the
    deduplicated rows.
    """
    job = DedupeReadings(spark, output or new_scratch_path(spark, "dedupe"))
    return job.replay(data_dir, micro_batches)


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Maintain a table of each node's current state.

    Keeps the reading with the latest event time, so a late file cannot overwrite newer state.
    Readings timestamped more than a minute after their arrival are ignored. Returns one row per
    node, with its severity.
    """
    job = LatestState(spark, output or new_scratch_path(spark, "state"))
    return job.replay(data_dir, micro_batches)


def stream_alert_transitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Emit one event when a memory alert is raised, and one when it clears.

    An alert is raised at 95 percent memory usage and clears below 80. This hysteresis avoids
    paging on every reading. Open alerts persist across restarts. Returns all events.
    """
    job = AlertTransitions(spark, output or new_scratch_path(spark, "alerts"))
    return job.replay(data_dir, micro_batches)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Alert when a node sends no data for more than a minute.

    The alert is written as soon as stream time passes the timeout, and is closed when the node
    resumes reporting. Returns one row per period of inactivity.
    """
    job = SilenceAlerts(spark, output or new_scratch_path(spark, "silences"))
    return job.replay(data_dir, micro_batches)


def stream_first_seen_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    micro_batches: int = 1,
) -> DataFrame:
    """Emit an event for each node that appears in the stream but has no history.

    Returns one row per new node name, based on its first arrival. Each name is emitted only once,
    even across restarts.
    """
    history = catalog.history(spark, data_dir)
    job = FirstSeenNodes(spark, output or new_scratch_path(spark, "new"), history)
    return job.replay(data_dir, micro_batches)
