"""Deduplication, expiry and rollups of the history for long-term retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import exact, health
from fleetgauge.functions.times import parse_time, slot_start, time_literal
from fleetgauge.operators.readings import NODE_KEY, with_parsed_timestamp
from fleetgauge.plans.picks import get_last_rows
from fleetgauge.plans.skew import join_lookup
from fleetgauge.sources.schemas import HISTORY, MEASURES, NODE_AND_MODEL


def without_replays(history: DataFrame) -> DataFrame:
    """Deduplicate rows from replayed batches, keeping the first and counting all in ``copies``.

    Rows without an update time can't be identified as duplicates, so they are all kept.
    """
    fallback_key = F.expr("IF(last_update_time != '', NULL, id)")
    dedup_columns = [*NODE_AND_MODEL, *MEASURES]
    extra_columns = [
        name for name in history.columns if name not in [*HISTORY, "copies"]
    ]
    copies_sql = "nvl(copies, 1)" if "copies" in history.columns else "1"
    return (
        history.groupBy(*dedup_columns, fallback_key)
        .agg(
            F.min("id").alias("id"),
            F.expr(f"sum({copies_sql}) AS copies"),
            *[F.min_by(name, "id").alias(name) for name in extra_columns],
        )
        .select(*HISTORY, "copies", *extra_columns)
    )


def find_expired_rows(history: DataFrame, cutoff: str, keep_latest: int) -> DataFrame:
    """Return rows with a valid update time before ``cutoff``.

    The newest ``keep_latest`` rows of each node never expire.
    """
    latest_rows = get_last_rows(
        history.select("instance_id", "id"), NODE_KEY, ["id"], keep_latest
    )
    retention_bounds = latest_rows.filter("position = 1").selectExpr(
        "instance_id", "id AS first_spared"
    )
    expiry_candidates = history.filter(
        parse_time("last_update_time") < time_literal(cutoff)
    )
    return (
        join_lookup(expiry_candidates, retention_bounds, NODE_KEY)
        .filter("id < first_spared")
        .select(*history.columns)
    )


def summarize_retention(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each node's retained and archived row counts and its oldest retained ID."""
    retained = history.select("instance_id", "id")
    return (
        retained.unionByName(archive.select("instance_id"), allowMissingColumns=True)
        .groupBy("instance_id")
        .agg(
            F.count("id").alias("kept_rows"),
            F.expr("count_if(id IS NULL) AS archived_rows"),
            F.min("id").alias("oldest_kept_id"),
        )
    )


def with_day(history: DataFrame) -> DataFrame:
    """Add the date of the update time as ``day``, or null if the time is invalid."""
    return history.withColumn("day", parse_time("last_update_time").cast("date"))


def build_day_manifest(dated_history: DataFrame) -> DataFrame:
    """Compute row counts and control totals per ``day`` for reconciliation after a rewrite."""
    return dated_history.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("instance_id").alias("nodes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("kv_evictions_in_batch").alias("kv_evictions"),
        F.sum("requests_completed").alias("requests_completed"),
    )


def build_hourly_rollup(history: DataFrame) -> DataFrame:
    """Aggregate by hour, node and GPU model, keeping the counts and sums needed to score health."""
    return (
        with_parsed_timestamp(history, "last_update_time", "at")
        .groupBy(slot_start("at", 3600).alias("hour_start"), *NODE_AND_MODEL)
        .agg(
            F.count("*").alias("record_count"),
            F.expr(f"count_if({health.OVERLOADED}) AS vram_exceed_count"),
            F.expr(f"count_if({health.EVICTING}) AS kv_eviction_count"),
            F.expr(f"count_if({health.IDLE}) AS idle_count"),
            F.max("peak_vram_usage").alias("peak_vram_usage"),
            exact.decimal_sum("avg_throughput").alias("throughput_sum"),
            F.count("avg_throughput").alias("throughput_count"),
            exact.decimal_sum("avg_ttft_ms").alias("ttft_sum"),
            F.count("avg_ttft_ms").alias("ttft_count"),
            F.sum("kv_evictions_in_batch").alias("kv_evictions"),
            F.sum("requests_completed").alias("requests_completed"),
        )
    )
