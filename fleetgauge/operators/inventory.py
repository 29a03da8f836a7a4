"""Reconcile the node inventory with reported telemetry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.text import non_empty, default_if_empty
from fleetgauge.functions.times import seconds_between
from fleetgauge.operators.readings import (
    ARRIVAL_ORDER,
    order_by_id,
    filter_named_nodes,
    deduplicate_by_file,
)
from fleetgauge.plans.picks import get_last_row
from fleetgauge.plans.skew import without


def reconcile(telemetry: DataFrame, inventory: DataFrame) -> DataFrame:
    """Classify each registered or reporting node as live, silent, never reported or unlisted."""
    reporting_nodes = (
        deduplicate_by_file(filter_named_nodes(telemetry), "instance_id", "arrived_at")
        .groupBy("instance_id")
        .agg(
            F.count("*").alias("readings"), F.max("arrived_at").alias("last_arrived_at")
        )
    )
    registered_nodes = inventory.selectExpr("id AS instance_id", "true AS listed")
    latest_arrival = telemetry.agg(F.max("arrived_at")).scalar()
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("readings").isNull(), "never_reported")
        .when(F.col("silent_s") > policy.SILENCE_SECONDS, "silent")
        .otherwise("live")
    )
    return (
        reporting_nodes.join(registered_nodes, "instance_id", "full")
        .withColumn("now", latest_arrival)
        .withColumn("silent_s", seconds_between("last_arrived_at", "now"))
        .select(
            "instance_id",
            status.alias("status"),
            F.expr("coalesce(readings, 0) AS readings"),
            "last_arrived_at",
            "silent_s",
        )
    )


def find_unknown_nodes(history: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the latest history row for each node name missing from the inventory."""
    df = history.select(
        default_if_empty("instance_id", policy.UNNAMED_LABEL).alias("name"),
        F.col("id").alias("latest_id"),
        "gpu_model",
        "last_update_time",
    )
    latest = get_last_row(df, ["name"], ["latest_id"])
    return without(latest, inventory.selectExpr("id AS name"), ["name"])


def find_name_collisions(history: DataFrame) -> DataFrame:
    """Find node names that differ only in case, accents or surrounding spaces.

    The ``usual_name`` is the most frequent spelling.
    """
    name_counts = (
        filter_named_nodes(history)
        .groupBy("instance_id")
        .agg(F.count("*").alias("record_count"))
    )
    name_window = Window.partitionBy(F.collate(F.trim("instance_id"), "UNICODE_CI_AI"))
    canonical_name = F.min_by(
        "instance_id", F.struct(-F.col("record_count"), "instance_id")
    )
    collision_cols = {
        "usual_name": canonical_name.over(name_window),
        "spellings": F.count("*").over(name_window),
    }
    return name_counts.withColumns(collision_cols).filter("spellings > 1")


def upsert_reported_hardware(inventory: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Upsert each node's latest complete hardware report into the inventory.

    Sets ``outcome`` to "inserted" or "updated" for affected rows and preserves it otherwise.
    """
    complete_readings = (
        filter_named_nodes(telemetry)
        .filter(non_empty("gpu_model"))
        .filter("vram_total_gb > 0")
    )
    reports = complete_readings.selectExpr(
        "instance_id AS id", *ARRIVAL_ORDER, "gpu_model", "vram_total_gb"
    )
    is_unchanged = (
        "gpu_model IS NULL OR (gpu <=> gpu_model AND vram_total <=> vram_total_gb)"
    )
    return (
        inventory.withColumn("listed", F.lit(True))
        .join(get_last_row(reports, ["id"], ARRIVAL_ORDER), "id", "full")
        .selectExpr(
            "id",
            "coalesce(gpu_model, gpu) AS gpu",
            "coalesce(vram_total_gb, vram_total) AS vram_total",
            "base_load",
            f"""CASE WHEN listed IS NULL THEN 'inserted'
                     WHEN {is_unchanged} THEN outcome
                     ELSE 'updated' END AS outcome""",
        )
    )


def find_model_periods(history: DataFrame) -> DataFrame:
    """Collapse each node's consecutive rows with the same GPU model into SCD Type 2 periods."""
    df, order = order_by_id(
        filter_named_nodes(history).filter(non_empty("gpu_model")),
        "gpu_model",
        "last_update_time",
    )
    df = order.previous(df, previous_model="gpu_model")
    df = df.withColumn("starts", F.expr("NOT gpu_model <=> previous_model"))
    periods = (
        order.running(df, sums={"period_no": F.expr("int(starts)")})
        .groupBy("instance_id", "period_no", "gpu_model")
        .agg(
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("record_count"),
            F.expr("max(last_update_time) FILTER (WHERE starts) AS valid_from"),
        )
    )
    return order.following(
        order.settled(periods), next=F.struct("valid_from")
    ).selectExpr(
        "instance_id",
        "period_no",
        "gpu_model",
        "id AS first_id",
        "last_id",
        "record_count",
        "valid_from",
        "next.valid_from AS valid_to",
        "next IS NULL AS is_current",
    )
