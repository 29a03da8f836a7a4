"""The shared history table, written by all ingest and maintenance jobs and read by all reports."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    parse_time,
    period,
)
from fleetgauge.operators import batches
from fleetgauge.operators.batches import BATCH_KEY, BATCH_TOTALS
from fleetgauge.plans.scratch import cached
from fleetgauge.plans.skew import get_shuffle_task_count, without
from fleetgauge.sources.schemas import BATCH_HISTORY, NODE_AND_MODEL, PERIOD
from fleetgauge.sources.tables import Delivery, Table, as_given

# Origin values for rows imported from an existing history and for rows upserted by a stream.
STORED, STREAM = "stored", "stream"

# Special partitions besides periods and days: the latest streaming batches, and undated rows.
OPEN, UNDATED = "open", "undated"

# How far behind the latest batch a batch stays open, to allow for upload latency.
OPEN_BATCH_SECONDS = 15

_PROVENANCE_SCHEMA = {"origin": "string", "batch_id": "bigint", "copies": "bigint"}
_SCHEMA = BATCH_HISTORY | _PROVENANCE_SCHEMA | batches.MERGE_STATE | PERIOD
_NODE_SORT_COLUMNS = ["period", "instance_id", "id"]
_MIN_TIME_SENTINEL = -(2**62)

# Finding the id cutoff for the latest rows gathers their ids in one task, so limit the row count.
_MAX_LOOKUP_ROWS = 10_000

# Number of low bits that monotonically_increasing_id uses for the row index within a task.
_ROW_BITS = 33


def day_of(partition: str) -> str:
    """Return the day partition for a period. Other partition names are returned unchanged."""
    return str(date.fromisoformat(partition[:8])) if partition.isdigit() else partition


class HistoryTable:
    """``<output>/history``: one row per batch, node and GPU model, with its ``origin``.

    New rows are partitioned into periods of a few minutes, which ``compact`` merges into day
    partitions sorted by node. A stream keeps its latest batches in the ``OPEN`` partition and
    appends them to their period once no more files are expected. A trigger therefore rewrites
    only seconds of history, unless a late file arrives for a closed batch.

    Ids are unique and increase in write order, with gaps. The table metadata stores an upper bound
    on the ids in each partition, so that reads of the latest rows can prune older partitions.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = Table(spark, f"{output}/history", _SCHEMA, "period", as_given)

    @property
    def merges(self) -> int:
        """The number of non-empty deliveries merged across all runs."""
        return self.table.note("merges", 0)

    def periods(self) -> list[str]:
        """Return the closed partitions not yet compacted into days, oldest first."""
        return [name for name in self.table.partitions() if name.isdigit()]

    def read(self) -> DataFrame:
        """Return all rows. Imported rows have null ``batch_start`` and ``readings``."""
        return self.table.read().select(*BATCH_HISTORY, "readings")

    def written_by(self, origin: str) -> DataFrame:
        """Return the rows with the given origin, including all columns."""
        return self.table.read().filter(_has_origin(origin))

    def newest(self, num_rows: int, counted: Column | str = "true") -> DataFrame:
        """Return enough of the latest rows to include ``num_rows`` that match ``counted``.

        Partitions are scanned in descending order of id upper bound until the rest can be pruned.
        """
        id_bounds = self._ceilings()
        partitions = sorted(id_bounds, key=id_bounds.get, reverse=True)
        scan_count = 2
        while scan_count < len(partitions) and num_rows <= _MAX_LOOKUP_ROWS:
            df = self.table.read(partitions[:scan_count])
            ids_df = (
                df.filter(counted).select("id").orderBy(F.desc("id")).limit(num_rows)
            )
            match_count, min_id = ids_df.agg(F.count("*"), F.min("id")).first()
            if match_count == num_rows and min_id >= id_bounds[partitions[scan_count]]:
                return df.filter(F.col("id") >= min_id)
            scan_count *= 2
        return self.table.read()

    def start_from(self, earlier: DataFrame) -> None:
        """Import an existing history with its ids, without a shuffle, if the table is new."""
        if self.table.version == 0:
            self._store_days(_mark_as_stored(earlier), cleared=(), spread=False)

    def replace(self, df: DataFrame, origin: str) -> None:
        """Overwrite the history with rows that already have ids and are partitioned by time."""
        df = df.withColumn("origin", F.lit(origin))
        self._store_days(df, self.table.partitions(), spread=False)

    def compact(
        self,
        days: Collection[date | None] | None = None,
        earlier: DataFrame | None = None,
    ) -> None:
        """Compact ``days`` (default: all) into a few files sorted by node, preserving rows and ids.

        A row's day comes from its batch start, falling back to its update time and then to None.
        If ``earlier`` is given, the imported rows for these days are reloaded from it.
        """
        partitions = [name for name in self.table.partitions() if name != OPEN]
        day_filter = F.lit(True)
        if days is not None:
            target_days = [str(day or UNDATED) for day in days]
            partitions, day_filter = [
                name for name in partitions if day_of(name) in target_days
            ], _day_partition().isin(target_days)
        df = self.table.read(partitions)
        if earlier is not None:
            is_ingested = ~_has_origin(STORED)
            imported_df = without(
                _mark_as_stored(earlier), self.table.read().filter(is_ingested), ["id"]
            )
            df = df.filter(is_ingested).unionByName(imported_df.filter(day_filter))
        self._store_days(df, partitions)

    def thin(
        self, partitions: Collection[str], retained_df: DataFrame, **metadata: object
    ) -> None:
        """Overwrite the given partitions with the subset of their rows in ``retained_df``."""
        metadata["ceilings_at"] = self.table.version + 1
        sorted_df = retained_df.repartitionByRange(
            *_NODE_SORT_COLUMNS
        ).sortWithinPartitions(*_NODE_SORT_COLUMNS)
        self._publish(sorted_df, cleared=partitions, **metadata)

    def append(
        self, df: DataFrame, origin: str, batch_col: str, **metadata: object
    ) -> None:
        """Append finalized rows, assigning ids in order of ``batch_col``, node and model."""
        sort_cols = [batch_col, *NODE_AND_MODEL]
        extra_cols = {"origin": F.lit(origin), "period": period("batch_start")}
        with cached(_align_to_schema(df.withColumns(extra_cols))) as new_df:
            if row_count := new_df.count():
                with_ids_df, highest_id = self._with_ids(
                    new_df.repartitionByRange(*sort_cols), sort_cols, row_count
                )
                self._publish(with_ids_df, highest_id=highest_id, **metadata)

    def merge(
        self, readings: DataFrame, delivery: Delivery | None = None, **metadata: object
    ) -> None:
        """Upsert valid readings into their five-second batches, once per delivery.

        Readings for a partially stored batch are merged into its rows. Rows in a closed batch keep
        their ids, while an open batch is assigned new ones. Neither the metrics nor the id order
        therefore depend on micro-batch boundaries.
        """
        if delivery and self.table.has(delivery):
            return
        with cached(_totals(readings)) as new_df:
            if not (period_stats := self._periods_of(new_df)):
                return
            affected_partitions = self._reopened(period_stats)
            merged_df = batches.with_measures(
                self._merged(new_df, affected_partitions, period_stats)
            )
            row_count = sum(p.rows for p in period_stats)
            if OPEN in self.table.partitions():
                row_count += self.table.read([OPEN]).count()
            with_ids_df, highest_id = self._with_ids(merged_df, BATCH_KEY, row_count)

            open_from = max(
                self._open_from,
                period_stats[-1].newest - OPEN_BATCH_SECONDS * MICROS_PER_SECOND,
            )
            open_partition = F.when(epoch_micros("batch_start") >= open_from, OPEN)
            extra_cols = {
                "origin": F.lit(STREAM),
                "period": F.coalesce(open_partition, "period"),
            }
            non_stream_df = self.table.read(affected_partitions).filter(
                ~_has_origin(STREAM)
            )
            self._publish(
                _align_to_schema(with_ids_df.withColumns(extra_cols)).unionByName(
                    non_stream_df
                ),
                delivery,
                affected_partitions,
                highest_id=highest_id,
                open_from=open_from,
                merges=self.merges + 1,
                **metadata,
            )

    @property
    def _open_from(self) -> int:
        """The cutoff, in epoch microseconds, before which all streaming batches are closed."""
        return self.table.note("open_from", _MIN_TIME_SENTINEL)

    def _periods_of(self, totals_df: DataFrame) -> list[Row]:
        """Collect each period's row count and ``oldest``, ``newest`` and ``first_open`` batch."""
        start_micros = epoch_micros("batch_start")
        stats_df = totals_df.groupBy("period").agg(
            F.count("*").alias("rows"),
            F.min(start_micros).alias("oldest"),
            F.max(start_micros).alias("newest"),
            F.min(F.when(start_micros >= self._open_from, start_micros)).alias(
                "first_open"
            ),
        )
        return sorted(stats_df.collect(), key=lambda p: p.newest)

    def _reopened(self, period_stats: list[Row]) -> list[str]:
        """Return ``OPEN``, then the partitions that may hold closed batches for these periods."""
        compacted_until = self.table.note("folded_until", _MIN_TIME_SENTINEL)
        days = {day_of(p.period) for p in period_stats if p.oldest < compacted_until}
        return [
            OPEN,
            *days,
            *(p.period for p in period_stats if p.oldest < self._open_from),
        ]

    def _merged(
        self, new_df: DataFrame, partitions: list[str], period_stats: list[Row]
    ) -> DataFrame:
        """Merge new totals with existing streaming totals, range-partitioned by ``BATCH_KEY``."""
        if set(partitions).isdisjoint(self.table.partitions()):
            return new_df.repartitionByRange(*BATCH_KEY)
        first_open = next(
            (p.first_open for p in period_stats if p.first_open is not None), None
        )
        needs_new_id = epoch_micros("batch_start") >= F.lit(first_open)
        existing_df = self.table.read(partitions).filter(_has_origin(STREAM))
        existing_df = existing_df.withColumn(
            "id", F.when(needs_new_id, None).otherwise(F.col("id"))
        )
        combined_df = (
            existing_df.select(*new_df.columns)
            .union(new_df)
            .repartitionByRange(*BATCH_KEY)
        )
        # A day partition's name sorts before those of its periods, which sort before OPEN.
        target_partition = F.min(F.least("period", period("batch_start")))
        return BATCH_TOTALS.merge(
            combined_df, *BATCH_KEY, id=F.min("id"), period=target_partition
        )

    def _with_ids(
        self, df: DataFrame, sort_cols: list[str], row_count: int
    ) -> tuple[DataFrame, int]:
        """Assign up to ``row_count`` missing ids, and return the rows and an id upper bound.

        ``df`` must be range-partitioned by ``sort_cols``. Each task assigns ids from its own range,
        so tasks need no coordination and a retried task produces the same ids.
        """
        last_id = self.table.note("highest_id", 0)
        row_index_sql = f"monotonically_increasing_id() % {2**_ROW_BITS}"
        new_id_sql = (
            f"{last_id + 1}L + spark_partition_id() * {row_count}L + {row_index_sql}"
        )
        sorted_df = df.sortWithinPartitions(F.isnotnull("id"), *sort_cols)
        with_ids_df = sorted_df.withColumn("id", F.expr(f"coalesce(id, {new_id_sql})"))
        return with_ids_df, last_id + row_count * get_shuffle_task_count(df)

    def _store_days(
        self, df: DataFrame, cleared: Collection[str], spread: bool = True
    ) -> None:
        """Write rows that already have ids to day partitions that are new or in ``cleared``."""
        df = _align_to_schema(df).withColumn("period", _day_partition())
        id_bounds = dict(df.groupBy("period").max("id").collect())
        partitioned_df = df.repartitionByRange(*_NODE_SORT_COLUMNS) if spread else df
        self._publish(
            partitioned_df.sortWithinPartitions(*_NODE_SORT_COLUMNS),
            cleared=cleared,
            ceilings=self._ceilings() | id_bounds,
            ceilings_at=self.table.version + 1,
            highest_id=max([self.table.note("highest_id", 0), *id_bounds.values()]),
            folded_until=self._open_from,
        )

    def _ceilings(self) -> dict[str, int]:
        """Return an upper bound on the ids in each partition."""
        id_bounds = self.table.note("ceilings", {})
        modified_partitions = self.table.partitions(self.table.note("ceilings_at", 0))
        id_bounds = id_bounds | dict.fromkeys(
            modified_partitions, self.table.note("highest_id", 0)
        )
        return {name: id_bounds[name] for name in self.table.partitions()}

    def _publish(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        cleared: Collection[str] = (),
        **metadata: object,
    ) -> None:
        current_metadata = {
            "ceilings": self._ceilings(),
            "ceilings_at": self.table.version,
        }
        self.table.append(df, delivery, cleared, **(current_metadata | metadata))


def _align_to_schema(df: DataFrame) -> DataFrame:
    """Select the table's columns, filling missing ones with typed nulls."""
    input_cols = set(df.columns)
    select_exprs = [
        n if n in input_cols else f"CAST(NULL AS {dtype}) AS {n}"
        for n, dtype in _SCHEMA.items()
    ]
    return df.selectExpr(*select_exprs)


def _has_origin(origin: str) -> Column:
    return F.col("origin").eqNullSafe(origin)


def _mark_as_stored(earlier: DataFrame) -> DataFrame:
    return _align_to_schema(earlier.withColumn("origin", F.lit(STORED)))


def _day_partition() -> Column:
    day = F.coalesce("batch_start", parse_time("last_update_time")).cast("date")
    return F.coalesce(day.cast("string"), F.lit(UNDATED))


def _totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings into ``BATCH_TOTALS``, adding ``period`` and a null ``id``."""
    return BATCH_TOTALS.of(batches.with_batch_start(readings), *BATCH_KEY).withColumns(
        {"period": period("batch_start"), "id": F.expr("bigint(NULL)")}
    )
