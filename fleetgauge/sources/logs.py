"""Append-only tables whose maintenance cost scales with new data rather than table size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import epoch_micros, period
from fleetgauge.plans.skew import without
from fleetgauge.plans.totals import Totals
from fleetgauge.sources.schemas import PERIOD, Schema
from fleetgauge.sources.tables import Delivery, Table

_MAX_FILTER_RANGES = 64
# Skip compaction for this many recent periods, since they still receive partial aggregates.
_UNCOMPACTED_PERIODS = 2


class TimeRange(NamedTuple):
    """The min and max timestamp, in microseconds, of a set of rows within one period."""

    period: str
    first: int
    last: int


def with_time_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``micros`` and ``period`` from ``time_col``, which must be equal across duplicates."""
    return df.withColumns(
        {"micros": epoch_micros(time_col), "period": period(time_col)}
    )


def get_time_ranges(df: DataFrame) -> list[TimeRange]:
    """Return the time range per period. Requires the columns from ``with_time_partition``."""
    ranges_df = df.groupBy("period").agg(F.min("micros"), F.max("micros"))
    return [TimeRange(*row) for row in ranges_df.collect()]


class TimePartitionedLog:
    """A table of rows from ``with_time_partition``, with lookups pruned by time range."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._columns = list(schema)
        self.table = Table(
            spark, path, schema | {"micros": "bigint"} | PERIOD, "period"
        )

    def read(self) -> DataFrame:
        """Read all rows, without the added ``micros`` and ``period`` columns."""
        return self.table.read().select(*self._columns)

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        ranges: Sequence[TimeRange],
        predicate: str = "true",
    ) -> DataFrame:
        """Anti-join ``df`` on ``keys`` against the stored rows that satisfy ``predicate``.

        ``ranges`` must cover all rows in ``df``. Ranges past the high-water mark need no read.
        For the rest, Parquet statistics are used to skip files outside the ranges.
        """
        max_micros = self.table.note("reached", None)
        lookup_ranges = [
            r for r in ranges if max_micros is not None and r.first <= max_micros
        ]
        if not lookup_ranges:
            return df
        existing_df = self.table.read(r.period for r in lookup_ranges).filter(predicate)
        if len(lookup_ranges) <= _MAX_FILTER_RANGES:
            range_filters = [
                f"micros BETWEEN {r.first}L AND {r.last}L" for r in lookup_ranges
            ]
            existing_df = existing_df.filter(" OR ".join(range_filters))
        return without(df, existing_df, keys)

    def append(
        self,
        df: DataFrame,
        ranges: Sequence[TimeRange],
        delivery: Delivery | None = None,
        **metadata: object,
    ) -> None:
        """Append rows covered by ``ranges`` and update the high-water mark."""
        if ranges:
            batch_max = max(r.last for r in ranges)
            max_micros = max(batch_max, self.table.note("reached", batch_max))
            self.table.append(df, delivery, reached=max_micros, **metadata)


class Ledger:
    """Tracks which input rows have been applied to a target table, regardless of arrival order.

    Rows from ``with_time_partition`` are first logged under a transaction ID (``ticket``), which
    the target table then commits together with the resulting changes. Entries whose ID was never
    committed are treated as aborted, so a job can fail between the two writes and safely be
    followed by any other job with any input.
    """

    def __init__(self, path: str, target_table: Table, row_id: Column) -> None:
        self._log = TimePartitionedLog(
            target_table.spark, path, {"entry": "bigint", "ticket": "bigint"}
        )
        self._counting = target_table
        self._identity = row_id

    def uncounted(self, df: DataFrame, ranges: Sequence[TimeRange]) -> DataFrame:
        """Return the rows that have no committed ledger entry."""
        is_committed = (
            f"ticket NOT IN ({', '.join(map(str, [0, *self._void_tickets()]))})"
        )
        keyed_df = df.withColumn("entry", self._identity)
        return self._log.unseen(
            keyed_df, ["entry", "micros"], ranges, is_committed
        ).drop("entry")

    def enter(self, df: DataFrame, ranges: Sequence[TimeRange]) -> dict[str, int]:
        """Log the rows and return the metadata to include in the target table's commit."""
        txn_id = self._log.table.version + 1
        entries_df = df.withColumns({"entry": self._identity, "ticket": F.lit(txn_id)})
        entries_df = entries_df.select(*self._log.table.schema).distinct()
        self._log.append(entries_df, ranges, ticket=txn_id, void=self._void_tickets())
        return {"ticket": txn_id}

    def _void_tickets(self) -> list[int]:
        last_txn_id = self._log.table.note("ticket", 0)
        uncommitted = (
            [last_txn_id] if last_txn_id > self._counting.note("ticket", 0) else []
        )
        return [*self._log.table.note("void", []), *uncommitted]


class TotalsLog:
    """Mergeable aggregates per key, stored as the partial aggregates of each batch.

    Batches only append, so they can contain rows with any timestamp. Partial aggregates are merged
    on read, and each period is compacted to one row per key once, after the stream has passed it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        totals: Totals,
        column_types: Schema,
    ) -> None:
        self._keys, self._totals = list(keys), totals
        schema = keys | {name: column_types[name] for name in totals.columns} | PERIOD
        self.table = Table(spark, path, schema, "period")

    def add(self, df: DataFrame, delivery: Delivery) -> None:
        """Append a batch's aggregates idempotently. The first key must be the time column."""
        partial_df = self._totals.of(df, *self._keys)
        self.table.append(
            partial_df.withColumn("period", period(self._keys[0])), delivery
        )
        last_compacted = self.table.note("folded", "")
        closed = [
            p
            for p in self.table.partitions()[:-_UNCOMPACTED_PERIODS]
            if p > last_compacted
        ]
        if to_compact := [p for p in closed if self.table.writes_in(p) > 1]:
            merged_df = self._totals.merge(
                self.table.read(to_compact), *self._keys, "period"
            )
            self.table.replace_partitions(merged_df, folded=closed[-1])

    def read(self) -> DataFrame:
        """Merge the partial aggregates into one row per key."""
        return self._totals.merge(self.table.read(), *self._keys)
