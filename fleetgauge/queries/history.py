"""Lifecycle of the shared history table: ingestion, serving and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import time_literal
from fleetgauge.jobs.archive import Archive
from fleetgauge.jobs.history import STREAM, HistoryTable
from fleetgauge.jobs.summary import LiveSummary
from fleetgauge.jobs.upkeep import deduplicate_replays
from fleetgauge.operators import batches, retention, serving
from fleetgauge.operators.batches import BATCH_KEY
from fleetgauge.operators.dashboard import DETAIL_POINTS
from fleetgauge.operators.readings import NODE_KEY
from fleetgauge.plans.picks import get_last_row
from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.queries.dashboard import DEFAULT_NODE
from fleetgauge.sources import catalog
from fleetgauge.sources.schemas import MEASURES
from fleetgauge.streaming.ingest import FileIngest
from fleetgauge.streaming.polls import PolledIngest


def shared_history_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    restart_at: str = "2026-03-17T00:35:00",
    micro_batches: int = 1,
) -> DataFrame:
    """Update the shared history table by running all of its writers.

    Starting from the stored history, ingests the loaded telemetry, the backlog of files that landed
    before ``restart_at``, and then the stream, which skips data already processed in the backlog.
    Replayed rows are deduplicated, daily partitions are compacted and the summary is refreshed.
    Returns each node's key metrics, its latest row and that row's origin. The job is idempotent.
    """
    output = output or new_scratch_path(spark, "history")
    stored_history = catalog.history(spark, data_dir)
    is_backlog = F.col("arrived_at") < time_literal(restart_at)
    ingest = FileIngest(spark, output)
    ingest.history.start_from(stored_history)
    ingest.intake.append_telemetry(catalog.telemetry(spark, data_dir))
    ingest.intake.catch_up(catalog.raw_logs(spark, data_dir).filter(is_backlog))
    ingest.replay(data_dir, micro_batches)

    history = deduplicate_replays(stored_history, output)
    history.compact()
    summary = LiveSummary(history, output)
    summary.bring_up_to_date()

    history_df = history.table.read().selectExpr(
        "id",
        "instance_id",
        "gpu_model AS latest_gpu_model",
        "peak_vram_usage AS latest_peak_vram",
        "last_update_time AS latest_update_time",
        "origin AS latest_origin",
    )
    latest_df = (
        get_last_row(history_df, NODE_KEY, ["id"])
        .withColumn("in_feed", serving.in_feed(history_df))
        .drop("id")
    )
    metric_cols = [
        "record_count",
        "total_tokens",
        "total_requests_completed",
        "health_score",
    ]
    return summary.read().select(*NODE_KEY, *metric_cols).join(latest_df, NODE_KEY)


def live_history_reads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    node: str = DEFAULT_NODE,
    limit: int = DETAIL_POINTS,
    micro_batches: int = 2,
) -> DataFrame:
    """Serve dashboard polls every 30 seconds while the stream writes to the history.

    Each poll reads the live ``feed`` and the latest ``limit`` rows for ``node`` from the history
    table, using partition pruning. Returns all rows of each response with their positions. Files
    that arrive later never change an earlier response.
    """
    job = PolledIngest(spark, output or new_scratch_path(spark, "polls"), node, limit)
    job.history.start_from(catalog.history(spark, data_dir))
    return job.replay(data_dir, micro_batches)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: str = "2026-03-12T00:00:00,2026-03-14T00:00:00",
) -> DataFrame:
    """Archive expired history rows while still including them in the summary.

    Runs once for each of the comma-separated ``cutoffs``. A row expires if it was updated before
    the cutoff, unless its node's detail chart still shows it. Returns the summary with retained
    and archived row counts per node.
    """
    output = output or new_scratch_path(spark, "retention")
    history = HistoryTable(spark, output)
    history.start_from(catalog.history(spark, data_dir))
    archive = Archive(history, output)
    summary = LiveSummary(history, output)
    for cutoff in cutoffs.split(","):
        archive.expire(cutoff)
    summary.bring_up_to_date()
    return retention.summarize_retention(history.read(), archive.read()).join(
        summary.read(), NODE_KEY
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess files that were quarantined only for a missing node name.

    Landed files are ingested first. Each released file gets its node name from its path, is merged
    into its original arrival batch and is removed from quarantine. Returns the upserted history
    rows, each with its counts of released and previously ingested files.
    """
    ingest = FileIngest(spark, output or new_scratch_path(spark, "release"))
    ingest.replay(data_dir)
    ingest.intake.release()
    batch_key = F.struct(*BATCH_KEY).alias("batch")
    released_counts = (
        batches.with_batch_start(ingest.intake.released.read())
        .groupBy(batch_key)
        .count()
    )
    return (
        ingest.history.written_by(STREAM)
        .select("*", batch_key)
        .join(released_counts, "batch")
        .selectExpr(
            *BATCH_KEY,
            "count released_files",
            "readings - count earlier_files",
            *MEASURES
        )
    )
