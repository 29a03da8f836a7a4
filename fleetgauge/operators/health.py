"""Node health score breakdowns and trends."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import health
from fleetgauge.operators import batches
from fleetgauge.operators.readings import (
    order_by_id,
    filter_named_nodes,
    with_parsed_timestamp,
)
from fleetgauge.operators.summary import HEALTH_TOTALS, with_health
from fleetgauge.plans.picks import with_row_number
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import join_lookup

ROLLING_ROWS = 5 * policy.BATCHES_PER_MINUTE

_SCORE_COLUMNS = [*HEALTH_TOTALS.counts, "avg_ttft_ms", "health_score"]


def compute_score_breakdown(history: DataFrame) -> DataFrame:
    """Compute each node's health score, band, penalty points per cause and main cause."""
    penalties = {cause: health.points(cause) for cause in health.PENALTY_CAUSES}
    max_penalty = F.greatest(*penalties.values())
    top_causes = [
        F.when((value == max_penalty) & (max_penalty > 0), cause)
        for cause, value in penalties.items()
    ]
    return with_health(HEALTH_TOTALS.of(history, "instance_id")).select(
        "instance_id",
        penalties["vram"].alias("vram_points"),
        penalties["evictions"].alias("eviction_points"),
        penalties["latency"].alias("latency_points"),
        "health_score",
        health.health_band("health_score").alias("health_band"),
        F.coalesce(*top_causes, F.lit("none")).alias("main_cause"),
    )


def count_by_severity(history: DataFrame) -> DataFrame:
    """Count each node's rows by VRAM severity, along with those that meet the alert threshold."""
    return (
        history.withColumn("severity", health.vram_severity("peak_vram_usage"))
        .groupBy("instance_id")
        .agg(
            F.expr("count_if(severity = 'CRITICAL') AS critical_rows"),
            F.expr("count_if(severity = 'HIGH') AS high_rows"),
            F.expr("count_if(severity = 'Normal') AS normal_rows"),
            F.expr(
                f"count_if(peak_vram_usage >= {policy.VRAM_CRITICAL}) AS alert_rows"
            ),
            F.count("*").alias("record_count"),
        )
        .withColumn("critical_share", F.expr("critical_rows / record_count"))
    )


def compute_daily_changes(history: DataFrame) -> DataFrame:
    """Compute each node's daily health score and its band change since the previous reported day."""
    timestamped = with_parsed_timestamp(
        filter_named_nodes(history), "last_update_time", "at"
    ).filter("at IS NOT NULL")
    daily_scores = with_health(
        HEALTH_TOTALS.of(timestamped, "instance_id", F.to_date("at").alias("day"))
    )
    day_window = Window.partitionBy("instance_id").orderBy("day")
    level_delta = health.health_level("health_score") - health.health_level(
        "previous_score"
    )
    band_change = (
        F.when(level_delta > 0, "worse")
        .when(level_delta < 0, "better")
        .when(level_delta == 0, "same")
    )
    return daily_scores.select(
        "instance_id",
        "day",
        "record_count",
        "health_score",
        health.health_band("health_score").alias("health_band"),
        F.lag("day").over(day_window).alias("previous_day"),
        F.lag("health_score").over(day_window).alias("previous_score"),
    ).withColumn("band_change", band_change.otherwise("first"))


def compute_rolling_scores(
    history: DataFrame, window_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Score each row of a named node over the last ``window_rows`` rows, including the current one."""
    df, order = order_by_id(
        filter_named_nodes(history),
        "peak_vram_usage",
        "kv_evictions_in_batch",
        "avg_ttft_ms",
    )

    def build_rolling_totals(window: WindowSpec) -> dict[str, Column]:
        return HEALTH_TOTALS.over(window.rowsBetween(1 - window_rows, 0))

    rolling_totals = order.nearby(df, build_rolling_totals, before=window_rows - 1)
    return with_health(rolling_totals).select("id", "instance_id", *_SCORE_COLUMNS)


def compute_refresh_snapshots(
    telemetry: DataFrame, batches_per_refresh: int = policy.BATCHES_PER_REFRESH
) -> DataFrame:
    """Snapshot each node's cumulative health after every ``batches_per_refresh`` non-empty batches.

    Readings are aggregated once into totals per node and refresh. Running sums over those totals
    avoid rescanning the full history for each refresh.
    """
    readings = batches.with_batch_start(telemetry.filter("instance_id IS NOT NULL"))
    batch_starts = materialize(readings.select("batch_start").distinct())
    last_refresh = batch_starts.count() // batches_per_refresh
    batch_starts = (
        with_row_number(batch_starts, ["batch_start"])
        .withColumn(
            "refresh_no", F.expr(f"(position - 1) div {batches_per_refresh} + 1")
        )
        .filter(f"refresh_no <= {last_refresh}")
    )
    refreshes = batch_starts.groupBy("refresh_no").agg(
        F.max("batch_start").alias("last_batch_start")
    )

    history = join_lookup(
        batches.aggregate_batch_measures(readings, "batch_start"),
        batch_starts,
        ["batch_start"],
    )
    refresh_window = Window.partitionBy("instance_id").orderBy("refresh_no")
    cumulative_window = refresh_window.rowsBetween(Window.unboundedPreceding, 0)
    unchanged_until = F.lead("refresh_no", 1, last_refresh + 1).over(refresh_window) - 1
    cumulative = HEALTH_TOTALS.of(history, "instance_id", "refresh_no").withColumns(
        {
            **HEALTH_TOTALS.merged_over(cumulative_window),
            "unchanged_until": unchanged_until,
        }
    )
    snapshots = with_health(cumulative).withColumn(
        "refresh_no", F.expr("explode(sequence(refresh_no, unchanged_until))")
    )
    return join_lookup(snapshots, refreshes, ["refresh_no"]).select(
        "refresh_no", "instance_id", "last_batch_start", *_SCORE_COLUMNS
    )
