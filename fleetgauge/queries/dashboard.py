"""Queries for the live dashboard and history requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.history import HistoryTable
from fleetgauge.operators import dashboard, inventory, serving
from fleetgauge.sources import catalog
from fleetgauge.sources.schemas import HISTORY

# Node name reported by all machines in the shared pool.
DEFAULT_NODE = "vLLM-Node-pool"


def latest_metrics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed: the latest row per node within the 200 most recent rows.

    Rows are numbered newest first. Nodes with no row among those 200 are omitted; use
    ``latest_per_node`` to cover the whole fleet.
    """
    return serving.get_latest_feed(
        _read_recent_history(spark, data_dir, serving.FEED_ROWS)
    )


def latest_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history row for each node, regardless of age.

    ``in_feed`` indicates whether the node appears in the live feed. In a large fleet, most nodes
    do not.
    """
    return serving.get_latest_per_node(catalog.history(spark, data_dir))


def node_history_full(
    spark: SparkSession, data_dir: str, node: str = DEFAULT_NODE, limit: int = 0
) -> DataFrame:
    """Return a node's history, numbered oldest first.

    Includes the latest ``limit`` rows, or all rows if the limit is 0 or less. The node name must
    match exactly.
    """
    return serving.get_node_history(
        _read_recent_history(spark, data_dir, limit, node), node, limit
    )


def node_detail_trend(
    spark: SparkSession,
    data_dir: str,
    node: str = DEFAULT_NODE,
    limit: int = dashboard.DETAIL_POINTS,
) -> DataFrame:
    """Build the throughput, peak memory usage and latency series for a node's detail chart.

    Returns one point for each of the latest ``limit`` rows, oldest first, labelled with the time
    of day. Null metrics are filled with 0.
    """
    return dashboard.build_detail_trend(
        _read_recent_history(spark, data_dir, limit, node), node, limit
    )


def node_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct nodes in the history, numbered in name order.

    Populates the dashboard node selector. Empty names are excluded.
    """
    return serving.node_list(catalog.history(spark, data_dir))


def recent_rows_per_node(
    spark: SparkSession, data_dir: str, limit: int = serving.PRELOAD_ROWS
) -> DataFrame:
    """Return the latest ``limit`` history rows for each named node.

    Lets a dashboard preload its charts with a single query instead of one request per node. Rows
    are numbered oldest first within each node.
    """
    return serving.get_recent_rows(catalog.history(spark, data_dir), limit)


def history_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the responses to all distinct history requests in one query.

    A request consists of a node and a row limit, where 0 means all rows. Each response matches
    ``node_history_full``, but the history is ranked only once.
    """
    requests = catalog.history_requests(spark, data_dir)
    return serving.answer_requests(requests, catalog.history(spark, data_dir))


def history_request_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each history request to the node's state at request time.

    Returns one row per request with the node's latest history row updated at or before that time,
    or nulls if there is none. The age of the matched row measures dashboard staleness.
    """
    requests = catalog.history_requests(spark, data_dir)
    return serving.get_state_as_of(requests, catalog.history(spark, data_dir))


def cluster_overview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each node's latest metrics for display.

    Returns one row per node. Memory severity is based on the displayed value: ``CRITICAL`` from
    95.0 percent, ``HIGH`` from 80.0, otherwise ``Normal``.
    """
    return dashboard.format_overview(
        dashboard.get_latest_rows(catalog.history(spark, data_dir))
    )


def live_overview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview table for the nodes in the live feed.

    Matches what a page polling ``latest_metrics_feed`` displays.
    """
    return dashboard.format_overview(latest_metrics_feed(spark, data_dir))


def vram_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently active memory overflow alerts.

    One row, with title and detail text, for each named node whose latest peak is at least 95
    percent before rounding. Older rows do not trigger alerts.
    """
    return dashboard.build_memory_alerts(
        dashboard.get_latest_rows(catalog.history(spark, data_dir))
    )


def trend_buffer(
    spark: SparkSession, data_dir: str, points: int = dashboard.BUFFER_POINTS
) -> DataFrame:
    """Return each node's latest trend points, with consecutive duplicates removed.

    A row is a duplicate if its update time equals the previous row's. The latest ``points``
    remaining rows per node are kept, and null metrics are filled with 0.
    """
    return dashboard.build_trend_buffer(catalog.history(spark, data_dir), points)


def live_chart_series(
    spark: SparkSession, data_dir: str, slots: int = dashboard.CHART_SLOTS
) -> DataFrame:
    """Build each node's initial chart series, padded to a fixed length.

    Takes the node's latest ``slots`` rows and drops consecutive duplicates by update time. Each
    series is left-padded with nulls so that all charts share one time axis.
    """
    return dashboard.build_initial_charts(catalog.history(spark, data_dir), slots)


def node_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's stat card values and gauge fill levels.

    Returns one row per node, based on its latest trend point. Full scale is 2,500 tokens per
    second for the throughput gauge and 600 ms for the latency gauge.
    """
    return dashboard.compute_gauges(catalog.history(spark, data_dir))


def new_node_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that appear in the history but not in the inventory.

    Returns one row per node name with the GPU model and update time of its latest row, ready for
    registration. An empty name is shown as ``Unknown``.
    """
    history = catalog.history(spark, data_dir)
    return inventory.find_unknown_nodes(history, catalog.inventory(spark, data_dir))


def _read_recent_history(
    spark: SparkSession, data_dir: str, limit: int, node: str | None = None
) -> DataFrame:
    """Read only as much history as needed for the latest ``limit`` rows, optionally for one node.

    Falls back to the full history if ``limit`` is below 1 or no history table has been published.
    """
    history = HistoryTable(spark, data_dir)
    if limit < 1 or not history.table.version:
        return catalog.history(spark, data_dir)
    node_filter = F.lit(True) if node is None else F.col("instance_id") == node
    return history.newest(limit, node_filter).select(*HISTORY)
