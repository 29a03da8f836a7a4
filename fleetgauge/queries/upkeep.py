"""Table maintenance: deduplication, compaction, rollups, upserts and repairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs import upkeep
from fleetgauge.jobs.minutes import MinuteTable
from fleetgauge.operators import retention
from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.sources import catalog


def history_replay_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate history rows caused by replayed batches.

    Among rows that differ only by id, the first is kept, with the row count in ``copies``. Rows
    with a null update time are all kept. Deduplicates and returns the history in ``output``,
    initialising it from ``data_dir`` if it does not exist.
    """
    output = output or new_scratch_path(spark, "cleanup")
    history = catalog.history(spark, data_dir)
    source_schema_cols = [F.col(name).cast(dtype) for name, dtype in history.dtypes]
    return (
        upkeep.deduplicate_replays(history, output)
        .table.read()
        .select(*source_schema_cols, "copies")
    )


def history_day_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: str | None = None,
) -> DataFrame:
    """Compact the history into a few files per daily partition.

    Small files from years of appends are slow to list and scan. All rows are preserved unchanged,
    and those without a valid timestamp go to the null partition. Returns per-day counts and sums
    from the written table for reconciliation with the source. ``days``, such as
    ``2026-03-12,none``, restricts the rewrite to those partitions. If ``output`` is ``data_dir``,
    the history is compacted in place.
    """
    day_strings = days.split(",") if days else []
    target_days = [
        None if day == "none" else date.fromisoformat(day) for day in day_strings
    ]
    output = output or new_scratch_path(spark, "compaction")
    history = upkeep.compact_days(
        catalog.history(spark, data_dir), output, target_days or None
    )
    return retention.build_day_manifest(retention.with_day(history.read()))


def history_hourly_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the history by hour for long-term retention.

    Writes and returns one row per hour, node and GPU model. Stores sums and counts instead of
    means, so averages and scores over longer periods can still be computed exactly.
    """
    output = output or new_scratch_path(spark, "rollup")
    return upkeep.roll_up_hours(catalog.history(spark, data_dir), output).read()


def late_window_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-minute aggregates of on-time readings, then merge in late-arriving ones.

    A reading is late if it arrives more than a minute after its event time. Returns one row per
    node and minute, whose ``outcome`` indicates whether the repair inserted it, updated it or left
    it unchanged. The merge is idempotent.
    """
    telemetry = catalog.telemetry(spark, data_dir)
    minute_table = MinuteTable(spark, output or new_scratch_path(spark, "minutes"))
    minute_table.publish(telemetry)
    minute_table.repair(telemetry)
    return minute_table.read()


def node_inventory_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each node's latest reported hardware into the inventory.

    New nodes are inserted, changed GPU models and memory sizes are updated, and no node is
    deleted. Returns the written inventory with each node's ``outcome``.
    """
    output = output or new_scratch_path(spark, "inventory")
    inventory = catalog.inventory(spark, data_dir)
    telemetry = catalog.telemetry(spark, data_dir)
    return upkeep.merge_inventory(inventory, telemetry, output).read()


def telemetry_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the loaded telemetry for analysis.

    Readings are deduplicated. Timestamps from a node with clock skew are shifted by its median
    lag, falling back to the arrival time if still implausible. Missing GPU models are filled from
    the inventory, and invalid values are set to null. Rows without a node are set aside. Returns
    the written table, in which each row records the repairs applied to it.
    """
    output = output or new_scratch_path(spark, "repair")
    telemetry = catalog.telemetry(spark, data_dir)
    inventory = catalog.inventory(spark, data_dir)
    return upkeep.repair_telemetry(telemetry, inventory, output).read()
