"""Publish the node summary by full refresh, from daily totals, or incrementally per delivery."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.archive import Archive
from fleetgauge.jobs.history import OPEN, HistoryTable, day_of
from fleetgauge.operators.summary import (
    MERGEABLE_SUMMARY,
    NODE_TOTALS,
    STORED_TOTALS,
    with_summary,
)
from fleetgauge.plans.scratch import materialize
from fleetgauge.sources.logs import Ledger, get_time_ranges, with_time_partition
from fleetgauge.sources.schemas import MEASURES, NODE_AND_MODEL, SUMMARY
from fleetgauge.sources.tables import Delivery, Table

# Deliveries from this source are numbered by the history table version they cover.
_HISTORY = "history"


class SummaryTable:
    """The ``<output>/summary`` table: one row per node, with a ``computed_at`` timestamp.

    Each write replaces the table atomically, so readers never see a partial summary.
    Rows also store the totals behind the published columns to support incremental merges.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._output = output
        schema = MERGEABLE_SUMMARY | {"computed_at": "timestamp"}
        self.table = Table(spark, f"{output}/summary", schema)

    def read(self) -> DataFrame:
        """Return the published summary."""
        return self.table.read().selectExpr(*SUMMARY)

    def refresh(
        self, history_df: DataFrame, archived_df: DataFrame | None = None
    ) -> None:
        """Recompute the summary from the full history and archived totals. No-op on empty input."""
        totals = NODE_TOTALS.of(history_df, "instance_id")
        self.publish(totals if archived_df is None else _merged(totals, archived_df))

    def apply(self, new_df: DataFrame, delivery: Delivery) -> None:
        """Merge new history rows into the summary without reading earlier history.

        Deliveries may arrive out of order, and applying one is idempotent.
        """
        applied = self.table.note("applied", {})
        ranges = applied.get(delivery.source, [])
        if not any(low <= delivery.number <= high for low, high in ranges):
            applied = applied | {
                delivery.source: _add_to_ranges(ranges, delivery.number)
            }
            self._upsert(new_df, applied=applied)

    def catch_up(self, batch_df: DataFrame, deliveries: int) -> None:
        """Upsert batch rows that no earlier catch-up processed, in equal time intervals.

        Rows may arrive in any order and be split across calls in any way. Each interval is
        committed separately, so a failed run keeps its progress.
        """
        if deliveries < 1:
            raise ValueError("There must be at least one delivery")
        row_hash = F.xxhash64(F.to_json(F.struct(*NODE_AND_MODEL, *MEASURES)))
        ledger = Ledger(f"{self._output}/summarised_rows", self.table, row_hash)
        partitioned_df = materialize(with_time_partition(batch_df, "batch_start"))
        if not (time_ranges := get_time_ranges(partitioned_df)):
            return
        new_df = ledger.uncounted(partitioned_df, time_ranges)
        start = min(r.first for r in time_ranges)
        end = max(r.last for r in time_ranges) + 1
        boundaries = [
            start + (end - start) * i // deliveries for i in range(deliveries + 1)
        ]
        for lower, upper in pairwise(boundaries):
            interval_df = new_df.filter(f"micros >= {lower} AND micros < {upper}")
            if not interval_df.isEmpty():
                self._upsert(interval_df, **ledger.enter(interval_df, time_ranges))

    def publish(
        self, totals: DataFrame, delivery: Delivery | None = None, **metadata: object
    ) -> None:
        """Overwrite the summary from per-node ``NODE_TOTALS``. No-op on empty input."""
        summary_df = with_summary(totals).withColumn(
            "computed_at", F.current_timestamp()
        )
        self.table.replace_partitions(summary_df, delivery, **metadata)

    def _upsert(self, new_df: DataFrame, **metadata: object) -> None:
        self.publish(
            _merged(self.table.read(), NODE_TOTALS.of(new_df, "instance_id")),
            **metadata,
        )


class LiveSummary(SummaryTable):
    """An incrementally refreshed summary of a history table and its archive.

    ``settled_totals`` holds one pre-aggregated row per day and node. A refresh adds the partitions
    not yet covered, and rereads a full day only if a late file or maintenance job changed it.
    """

    def __init__(self, history: HistoryTable, output: str) -> None:
        super().__init__(history.table.spark, output)
        self._history = history
        daily_schema = STORED_TOTALS | {"day": "string"}
        self._settled = Table(
            self.table.spark, f"{output}/settled_totals", daily_schema, "day"
        )

    def bring_up_to_date(self) -> None:
        """Publish the summary for the current version of the history table."""
        pending_partitions, stale_days = self._unsettled()
        partial_totals = [
            NODE_TOTALS.of(self._history.table.read(pending_partitions), "instance_id"),
            self._settled.read(set(self._settled.partitions()) - stale_days),
            Archive(self._history, self._output).totals(),
        ]
        self.publish(_merged(*partial_totals), self._history_version())

    def settle(self) -> None:
        """Roll history up into daily totals, excluding the open and most recent partitions."""
        pending_partitions, stale_days = self._unsettled()
        pending_partitions = set(pending_partitions) - {
            OPEN,
            *self._history.periods()[-1:],
        }
        if not (pending_partitions or stale_days):
            return
        covered = {name for name in self._covered() if day_of(name) not in stale_days}
        day = F.regexp_replace("period", r"^(\d{4})(\d\d)(\d\d)\d{4}$", "$1-$2-$3")
        pending_df = self._history.table.read(pending_partitions).withColumn("day", day)
        existing_df = self._settled.read(
            set(map(day_of, pending_partitions)) - stale_days
        )
        combined_df = existing_df.unionByName(
            NODE_TOTALS.of(pending_df, "day", "instance_id")
        )
        self._settled.replace_partitions(
            NODE_TOTALS.merge(combined_df, "day", "instance_id"),
            self._history_version(),
            cleared=stale_days,
            covered=sorted(covered | pending_partitions),
        )

    def _covered(self) -> set[str]:
        return set(self._settled.note("covered", []))

    def _unsettled(self) -> tuple[list[str], set[str]]:
        """Return the partitions not covered by valid totals and the days with stale totals."""
        covered = self._covered()
        current = self._history.table.partitions()
        changed = self._history.table.partitions(
            self._settled.last_number(_HISTORY) or 0
        )
        stale_days = set(map(day_of, covered - set(current).difference(changed)))
        pending = [
            name
            for name in current
            if name not in covered or day_of(name) in stale_days
        ]
        return pending, stale_days

    def _history_version(self) -> Delivery:
        return Delivery(_HISTORY, self._history.table.version)


def _merged(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    totals = first_df.select(*STORED_TOTALS)
    for other_df in other_dfs:
        totals = totals.unionByName(other_df.select(*STORED_TOTALS))
    return NODE_TOTALS.merge(totals, "instance_id")


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Return sorted, inclusive integer ranges with ``number`` added and adjacent ranges merged."""
    merged: list[list[int]] = []
    for low, high in sorted([*ranges, [number, number]]):
        if merged and low == merged[-1][1] + 1:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
