"""Ingestion paths for the history table. Each file is ingested exactly once across all of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.jobs.history import HistoryTable
from fleetgauge.operators import batches, records, uploads
from fleetgauge.plans.scratch import cached, materialize
from fleetgauge.plans.skew import without
from fleetgauge.sources.landing import with_file_id
from fleetgauge.sources.logs import (
    TimeRange,
    Ledger,
    TimePartitionedLog,
    get_time_ranges,
    with_time_partition,
)
from fleetgauge.sources.schemas import (
    BATCH_HISTORY,
    LANDED_FILE,
    NODE_AND_MODEL,
    QUARANTINED_FILES,
)
from fleetgauge.sources.tables import Delivery, Table

# Origin values for append-only rows.
APPEND = "append"
BACKLOG = "backlog"
TRIGGER = "trigger"

_REJECTED_SCHEMA = {
    name: dtype for name, dtype in BATCH_HISTORY.items() if name != "id"
}
_FILE_KEY = ["file_path"]


class IngestTables:
    """The ``history`` table in an output directory, and the tables for rejected input.

    Invalid files are appended to ``quarantine`` and invalid rows to ``refused_rows``, skipping
    existing entries. ``released`` lists the files that have been released from quarantine.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.history = HistoryTable(spark, output)
        self.quarantine = TimePartitionedLog(
            spark, f"{output}/quarantine", QUARANTINED_FILES
        )
        self.released = TimePartitionedLog(
            spark, f"{output}/released", LANDED_FILE | NODE_AND_MODEL
        )
        self.refused = Table(
            spark, f"{output}/refused_rows", _REJECTED_SCHEMA | {"reason": "string"}
        )
        self._ledger = Ledger(
            f"{output}/counted_files", self.history.table, F.col("file_id")
        )

    def append_telemetry(self, telemetry_df: DataFrame) -> None:
        """Aggregate new files into five-second batches and append them, keeping existing rows.

        New files for a batch that is already stored produce an additional row for that batch.
        """
        readings_df = with_time_partition(telemetry_df, "arrived_at")
        time_ranges = get_time_ranges(readings_df)
        new_df = self._ledger.uncounted(readings_df, time_ranges)
        with cached(
            batches.with_rejection_reason(batches.aggregate_by_arrival_window(new_df))
        ) as candidates_df:
            rejected_df = candidates_df.filter("reason IS NOT NULL")
            self.refused.append(
                self.refused.absent(rejected_df, list(_REJECTED_SCHEMA))
            )
            valid_df = candidates_df.filter("reason IS NULL")
            self.history.append(
                valid_df,
                APPEND,
                "batch_start",
                **self._ledger.enter(new_df, time_ranges),
            )

    def merge_files(
        self, files_df: DataFrame, delivery: Delivery | None = None
    ) -> None:
        """Merge landed files into five-second batches by arrival time."""
        if delivery and self.history.table.has(delivery):
            return
        parsed_df, time_ranges = self._parse_new(files_df)
        with cached(parsed_df):
            self.history.merge(
                records.accepted(parsed_df),
                delivery,
                **self._book(parsed_df, time_ranges),
            )

    def append_trigger(self, files_df: DataFrame, batch_id: int | Column) -> None:
        """Append landed files as a trigger's batch. Pass a column for a per-file ``batch_id``."""
        parsed_df, time_ranges = self._parse_new(files_df)
        with cached(parsed_df):
            batches_df = batches.aggregate_by_batch_id(
                parsed_df.withColumn("batch_id", F.lit(batch_id))
            )
            self.history.append(
                batches_df, TRIGGER, "batch_id", **self._book(parsed_df, time_ranges)
            )

    def catch_up(
        self, files_df: DataFrame, files_per_batch: int = policy.FILES_PER_TRIGGER
    ) -> None:
        """Append a backlog of files as the batches a rate-limited ingest would have produced.

        All batches are processed in parallel instead of one per trigger. Batch ids continue from
        those of earlier backlogs. A backlog can be arbitrarily large, so it is not cached.
        """
        (last_batch_id,) = (
            self.history.written_by(BACKLOG)
            .selectExpr("nvl(max(batch_id), -1)")
            .first()
        )
        parsed_df, time_ranges = self._parse_new(files_df)
        batches_df = batches.aggregate_backlog_batches(
            files_df, parsed_df, files_per_batch, first=last_batch_id + 1
        )
        self.history.append(
            batches_df, BACKLOG, "batch_id", **self._book(parsed_df, time_ranges)
        )

    def release(self) -> None:
        """Reprocess quarantined files that lack only a node id, recovering it from the path."""
        quarantine_table = self.quarantine.table
        recovered_df = materialize(
            with_file_id(uploads.recover_node_from_path(quarantine_table.read()))
        )
        if not (time_ranges := get_time_ranges(recovered_df)):
            return
        new_df = self._ledger.uncounted(recovered_df, time_ranges)
        self.history.merge(new_df, **self._ledger.enter(new_df, time_ranges))
        self.released.append(
            self.released.unseen(recovered_df, _FILE_KEY, time_ranges), time_ranges
        )
        periods = [time_range.period for time_range in time_ranges]
        quarantine_table.replace_partitions(
            without(quarantine_table.read(periods), recovered_df, _FILE_KEY),
            cleared=periods,
        )

    def _parse_new(self, files_df: DataFrame) -> tuple[DataFrame, list[TimeRange]]:
        """Parse the files not yet ingested, and return them with the input's time ranges."""
        files_df = with_time_partition(with_file_id(files_df), "arrived_at")
        time_ranges = get_time_ranges(files_df)
        return (
            records.parse_files(self._ledger.uncounted(files_df, time_ranges)),
            time_ranges,
        )

    def _book(
        self, parsed_df: DataFrame, time_ranges: list[TimeRange]
    ) -> dict[str, int]:
        """Quarantine invalid files, record valid ones in the ledger and return commit metadata."""
        invalid_df = self.quarantine.unseen(
            parsed_df.filter("reason IS NOT NULL"), _FILE_KEY, time_ranges
        )
        self.quarantine.append(invalid_df, time_ranges)
        return self._ledger.enter(parsed_df.filter("reason IS NULL"), time_ranges)
