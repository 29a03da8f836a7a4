"""Queries for the node summary, the summary page and health trends."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.archive import archived_totals
from fleetgauge.jobs.summary import SummaryTable
from fleetgauge.operators import batches, health, reports
from fleetgauge.operators.summary import summarize_nodes
from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.sources import catalog
from fleetgauge.sources.tables import Delivery


def node_summary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the per-node summary and health score from the full history.

    The score ranges from 0 to 100, and higher is worse: up to 60 points for the fraction of
    overloaded batches, up to 30 for the fraction with cache evictions, and one for every 10 ms of
    mean time to first token above 200 ms. Archived rows are included. Atomically overwrites the
    summary table, unless the history is empty, and returns it.
    """
    summary = SummaryTable(spark, output or new_scratch_path(spark, "summary"))
    summary.refresh(catalog.history(spark, data_dir), archived_totals(spark, data_dir))
    return summary.read()


def node_summary_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Update the node summary incrementally without rescanning old history.

    The stored history is aggregated once. Telemetry batches are then upserted in ``deliveries``
    idempotent increments. Returns the summary, which matches a full refresh over all rows.
    """
    summary = SummaryTable(spark, output or new_scratch_path(spark, "incremental"))
    summary.apply(catalog.history(spark, data_dir), Delivery("stored history"))
    readings = catalog.telemetry(spark, data_dir).filter("instance_id IS NOT NULL")
    summary.catch_up(batches.aggregate_by_arrival_window(readings), deliveries)
    return summary.read()


def summary_refresh_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the snapshot that each periodic summary refresh would have published.

    Returns one row per refresh and node seen so far, with its cumulative counts and health score.
    A refresh runs after every 12 non-empty telemetry batches.
    """
    return health.compute_refresh_snapshots(catalog.telemetry(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all summary columns for regular nodes, worst health score first.

    Regular nodes are those whose name starts with ``vLLM-Node-``. Ties are broken by name, so the
    ordering is deterministic.
    """
    return reports.report(_load_or_compute_summary(spark, data_dir))


def ranked_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the report's nodes by each sortable column, ascending and descending.

    Returns nine rows per node, so the UI can sort or paginate a large fleet by filtering on rank.
    Nulls sort as 0, and ties keep the report's order.
    """
    return reports.rankings(_load_or_compute_summary(spark, data_dir))


def cluster_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster-level metrics for the summary page.

    Returns a single row over the regular nodes: node count, total tokens, overloaded batches,
    batches with evictions and mean time to first token. Nulls count as 0, including in the mean.
    """
    return reports.compute_cluster_totals(_load_or_compute_summary(spark, data_dir))


def behavior_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary page's node table for display.

    Returns one row per node in ``summary_report``, with abbreviated numbers and with bands for the
    cache hit rate and the health score.
    """
    return reports.format_behavior_table(_load_or_compute_summary(spark, data_dir))


def health_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each node's health score by component.

    Returns one row per node with its band, its points for memory, evictions and latency, and the
    largest contributor, which indicates what to fix first.
    """
    return health.compute_score_breakdown(catalog.history(spark, data_dir))


def vram_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's batches by memory severity.

    Distinguishes persistently critical nodes from newly critical ones. ``alert_rows`` can be lower
    than ``critical_rows`` because severity uses the rounded peak and alerts use the unrounded one.
    """
    return health.count_by_severity(catalog.history(spark, data_dir))


def daily_health_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's daily health score.

    Returns one row per named node and update date. The band is marked ``better``, ``worse`` or
    ``same`` relative to the node's previous day with data.
    """
    return health.compute_daily_changes(catalog.history(spark, data_dir))


def rolling_health(
    spark: SparkSession, data_dir: str, span: int = health.ROLLING_ROWS
) -> DataFrame:
    """Compute each node's health score over a rolling window of batches.

    Returns one row per history row of a named node, scored over the trailing ``span`` rows,
    including the current one. This surfaces recent problems that the full-history summary dilutes.
    """
    return health.compute_rolling_scores(catalog.history(spark, data_dir), span)


def _load_or_compute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the summary published to ``data_dir`` by a monitoring job, or compute it if missing."""
    summary = SummaryTable(spark, data_dir)
    if summary.table.version:
        return summary.read()
    return summarize_nodes(catalog.history(spark, data_dir))
