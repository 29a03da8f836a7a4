"""Data quality checks and reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import policy
from fleetgauge.operators import inventory, quality, records, uploads
from fleetgauge.sources import catalog


def raw_log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the raw logs: unknown fields and type mismatches.

    Returns one row per top-level field name and JSON type, considering only files that contain
    exactly one object. The status is ``ok``, ``unknown`` or ``mismatch``. The first and last
    arrival times help identify the rollout that changed the format.
    """
    return records.schema_drift(catalog.raw_logs(spark, data_dir))


def telemetry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric field per GPU model.

    Returns one row per model and field with its null count, invalid value count, range and mean
    over all telemetry rows. Helps identify missing or faulty sensors before they distort a report.
    """
    return quality.profile_fields(catalog.telemetry(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and out-of-order delivery for each node.

    Lag is arrival time minus event time. Returns one row per node with the range and exact median
    of the lag, and counts of late and out-of-order readings. A median of more than 30 seconds in
    either direction flags the node for suspected clock skew.
    """
    return quality.compute_arrival_lag(catalog.telemetry(spark, data_dir))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inventory with the nodes that report telemetry.

    Returns one row per registered or reporting node, classified as ``live``, ``silent``,
    ``never_reported`` or ``unlisted``. Inactivity is measured against the latest arrival time in
    the telemetry, so the result does not depend on node clocks or on when the query runs.
    """
    telemetry = catalog.telemetry(spark, data_dir)
    return inventory.reconcile(telemetry, catalog.inventory(spark, data_dir))


def node_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node names that are likely spelling variants of the same node.

    Variants split a node's history and health score, and a case-insensitive database would reject
    the second name as a duplicate. Returns one row per variant, with the most frequent spelling.
    """
    return inventory.find_name_collisions(catalog.history(spark, data_dir))


def bad_file_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quarantined files by source.

    Returns one row per site and node, parsed from the file path, with file counts by reason and
    the first and last arrival times. Helps distinguish a faulty exporter from a site-wide failure.
    """
    return uploads.summarize_bad_file_sources(catalog.raw_logs(spark, data_dir))


def ingest_backlog(
    spark: SparkSession,
    data_dir: str,
    files_per_trigger: int = policy.FILES_PER_TRIGGER,
    interval_s: int = policy.BATCH_SECONDS,
) -> DataFrame:
    """Compute the streaming ingestion backlog under a per-trigger file limit.

    Returns one row per trigger that finds new files, with the number of files left pending and
    the seconds until the last one is picked up. A steadily growing delay means the dashboards
    will never catch up and the limit must be raised.
    """
    raw_logs = catalog.raw_logs(spark, data_dir)
    return uploads.compute_backlog_per_trigger(raw_logs, files_per_trigger, interval_s)
