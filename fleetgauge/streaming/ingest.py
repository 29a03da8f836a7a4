"""The monitoring job: ingests landed files into the history and refreshes the node summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import policy
from fleetgauge.jobs.history import STREAM, day_of
from fleetgauge.jobs.intake import IngestTables
from fleetgauge.jobs.summary import LiveSummary
from fleetgauge.operators.batches import BATCH_KEY
from fleetgauge.sources.schemas import MEASURES
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Writes ``history`` rows per five-second arrival window, and invalid files to ``quarantine``.

    Batches are based on file arrival time rather than triggers, so catching up after downtime
    produces the same history as running live. Files already ingested by another job are skipped.
    """

    input_table = "raw_logs"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.intake = IngestTables(spark, output)
        self.history, self.quarantine = self.intake.history, self.intake.quarantine

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        self.intake.merge_files(batch, delivery)

    def result(self) -> DataFrame:
        return self.history.written_by(STREAM).select(*BATCH_KEY, *MEASURES)


class Monitor(FileIngest):
    """Also refreshes ``summary`` every ``refresh_every`` non-empty micro-batches, and on finish.

    The first refresh of each day compacts the partitions of earlier days, so that neither
    refreshes nor dashboard reads slow down as the history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        refresh_every: int = policy.BATCHES_PER_REFRESH,
    ) -> None:
        super().__init__(spark, output)
        self.refresh_every = refresh_every
        self.summary = LiveSummary(self.history, output)

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        super().write(batch, delivery)
        if (
            self.history.table.has(delivery)
            and self.history.merges % self.refresh_every == 0
        ):
            if past_days := sorted(set(map(day_of, self.history.periods())))[:-1]:
                self.history.compact([date.fromisoformat(day) for day in past_days])
            self.summary.settle()
            self.summary.bring_up_to_date()

    def finish(self) -> None:
        self.summary.bring_up_to_date()

    def result(self) -> DataFrame:
        return self.summary.read()
