"""Periodic table maintenance. Each job rewrites a table in the output directory and returns it."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.jobs.history import HistoryTable
from fleetgauge.operators import estimates, inventory, repair, retention
from fleetgauge.plans.scratch import materialize
from fleetgauge.sources.schemas import INVENTORY, get_schema
from fleetgauge.sources.tables import Table


def deduplicate_replays(history_df: DataFrame, output: str) -> HistoryTable:
    """Remove duplicates caused by replayed batches from ``<output>/history``.

    If the table does not exist yet, it is initialised from ``history_df``.
    """
    history = HistoryTable(history_df.sparkSession, output)
    if history.table.version:
        history.thin(
            history.table.partitions(), retention.without_replays(history.table.read())
        )
    else:
        history.compact(earlier=materialize(retention.without_replays(history_df)))
    return history


def compact_days(
    history_df: DataFrame, output: str, days: Collection[date | None] | None = None
) -> HistoryTable:
    """Compact the history into a few files per day in ``<output>/history``, without changing rows.

    If ``days`` is given, only those days are rewritten and all other files are left untouched.
    A None entry selects rows without a valid timestamp. The input may come from the target table.
    """
    history = HistoryTable(history_df.sparkSession, output)
    history.compact(days, earlier=history_df)
    return history


def repair_telemetry(
    telemetry: DataFrame, registered_df: DataFrame, output: str
) -> Table:
    """Write ``repaired_telemetry``; quarantine rows with no instance ID in ``nameless_rows``."""
    missing_id_df = telemetry.filter("nvl(instance_id, '') = ''").distinct()
    _overwrite_table(
        missing_id_df.withColumn("reason", F.lit("no_instance")),
        f"{output}/nameless_rows",
    )
    return _overwrite_table(
        repair.repaired(telemetry, registered_df), f"{output}/repaired_telemetry"
    )


def roll_up_hours(history_df: DataFrame, output: str) -> Table:
    """Write ``hourly_history``, an hourly rollup of the history for long-term retention."""
    return _overwrite_table(
        retention.build_hourly_rollup(history_df), f"{output}/hourly_history"
    )


def build_hourly_sketches(history_df: DataFrame, output: str) -> Table:
    """Write ``node_sketches``, the hourly sketches for approximate distinct node counts."""
    return _overwrite_table(
        estimates.build_hourly_node_sketches(history_df), f"{output}/node_sketches"
    )


def merge_inventory(
    registered_df: DataFrame, telemetry: DataFrame, output: str
) -> Table:
    """Upsert reported hardware into ``inventory``, which is initialised from the registered nodes.

    A node's ``outcome`` comes from the last merge that changed it.
    """
    table = Table(
        registered_df.sparkSession,
        f"{output}/inventory",
        INVENTORY | {"outcome": "string"},
    )
    initial_df = registered_df.withColumn("outcome", F.lit("unchanged"))
    current_df = table.read() if table.version else initial_df
    table.replace(inventory.upsert_reported_hardware(current_df, telemetry))
    return table


def _overwrite_table(df: DataFrame, path: str) -> Table:
    table = Table(df.sparkSession, path, get_schema(df))
    table.replace(df)
    return table
