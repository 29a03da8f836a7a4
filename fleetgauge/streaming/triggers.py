"""Live ingestion with one batch per processing-time trigger.

Writes are append-only, which makes this the lowest-latency ingestion mode. The trade-off is that
the output depends on trigger timing.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.jobs.database_sync import ServingDatabase
from fleetgauge.jobs.intake import TRIGGER
from fleetgauge.operators import batches, records
from fleetgauge.plans.picks import with_row_number
from fleetgauge.plans.scratch import cached
from fleetgauge.sources import catalog
from fleetgauge.sources.files import Location
from fleetgauge.sources.logs import get_time_ranges, with_time_partition
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.ingest import FileIngest


class TriggerBatches(FileIngest):
    """Appends each trigger's files to ``history``, keyed by trigger number."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._files_per_trigger = policy.FILES_PER_TRIGGER
        self._triggers_at_once = 1

    def replay_triggers(
        self,
        data_dir: str,
        files_per_trigger: int,
        micro_batches: int,
        interval_s: float = 0,
    ) -> DataFrame:
        """Replay the stored files oldest first, with ``files_per_trigger`` files in each trigger.

        With an interval, each trigger runs on schedule as its own micro-batch. Without one, the
        whole backlog runs in at most ``micro_batches``, because every micro-batch has seconds of
        fixed overhead. A trigger has the same files and the same number either way.
        """
        if min(files_per_trigger, micro_batches) < 1:
            raise ValueError(
                "A trigger must take at least one file, in at least one micro-batch"
            )
        # Trigger numbers depend on these batch sizes, so a restart must reuse the first run's.
        config_file = Location.of(self.spark, f"{self.output}/replay/triggers.json")
        if not config_file.exists():
            backlog_size = (
                0 if interval_s else catalog.raw_logs(self.spark, data_dir).count()
            )
            triggers_per_batch = max(
                -(-backlog_size // (files_per_trigger * micro_batches)), 1
            )
            config_file.create_file(json.dumps([files_per_trigger, triggers_per_batch]))
        self._files_per_trigger, self._triggers_at_once = json.loads(
            config_file.read_text()
        )
        files_per_batch = self._files_per_trigger * self._triggers_at_once
        return self.replay(
            data_dir, rows_per_batch=files_per_batch, interval_s=interval_s
        )

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        trigger_number = F.lit(delivery.number * self._triggers_at_once)
        if self._triggers_at_once > 1:
            batch = with_row_number(batch, ["arrived_at", "file_path"])
            trigger_number += F.expr(f"(position - 1) div {self._files_per_trigger}")
        self.intake.append_trigger(batch, trigger_number)

    def result(self) -> DataFrame:
        return batches.to_numbered_batches(self.history.written_by(TRIGGER))


class DatabaseMonitor(FileIngest):
    """Writes to the relational database that serves the dashboards.

    Each trigger's rows are appended to the history table. The summary table is refreshed after
    every ``refresh_every`` non-empty triggers, and on finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        database: ServingDatabase,
        refresh_every: int = policy.BATCHES_PER_REFRESH,
    ) -> None:
        super().__init__(spark, output)
        self.database = database
        self.refresh_every = refresh_every

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        batch_key = F.lit(f"{delivery.source}-{delivery.number:010d}")
        with cached(records.parse_files(batch)) as parsed:
            rejected = with_time_partition(records.quarantined(parsed), "arrived_at")
            self.quarantine.append(rejected, get_time_ranges(rejected), delivery)
            accepted = records.accepted(parsed).withColumn("batch_key", batch_key)
            with cached(
                batches.aggregate_batch_measures(accepted, "batch_key")
            ) as measures:
                self.database.append(measures)
        if (delivery.number + 1) % self.refresh_every == 0:
            self.database.refresh_summary()

    def finish(self) -> None:
        self.database.refresh_summary()

    def result(self) -> DataFrame:
        return self.database.summary()
