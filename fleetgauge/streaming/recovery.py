"""Ingestion of loaded telemetry, and a drill that demonstrates its crash recovery."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.history import STREAM, HistoryTable
from fleetgauge.sources.schemas import REJECTED_TELEMETRY
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.job import StreamJob


class TelemetryIngest(StreamJob):
    """Writes ``history`` per five-second arrival window. Null instance IDs go to ``set_aside``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.history = HistoryTable(spark, output)
        self.set_aside = self._table("set_aside", REJECTED_TELEMETRY)

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        rejected = batch.filter("instance_id IS NULL").withColumn(
            "reason", F.lit("no_instance")
        )
        self.set_aside.append(rejected, delivery)
        self.history.merge(batch.filter("instance_id IS NOT NULL"), delivery)

    def result(self) -> DataFrame:
        """Return per-batch reconciliation totals that expose lost or duplicated history rows."""
        return (
            self.history.written_by(STREAM)
            .groupBy("batch_start")
            .agg(
                F.count("*").alias("history_rows"),
                F.count_distinct("instance_id").alias("nodes"),
                F.sum("readings").alias("input_rows"),
                F.sum("kv_evictions_in_batch").alias("kv_evictions"),
                F.sum("requests_completed").alias("requests_completed"),
            )
        )


class _CrashingIngest(TelemetryIngest):
    """Simulates a crash after the rows are written but before the checkpoint is committed."""

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        super().write(batch, delivery)
        raise InterruptedError("The restart drill stops the ingest here on purpose")


def run_crash_recovery_drill(
    spark: SparkSession, data_dir: str, output: str, num_slices: int = 2
) -> DataFrame:
    """Crash the job after its first micro-batch, restart it, and return reconciliation totals.

    Each restart recovers only from the checkpoint and the tables. Suppressing the first run's
    exception does not hide a real error, which would recur after the restart.
    """
    crashing_job = _CrashingIngest(spark, output)
    with crashing_job.open_replay(data_dir, num_slices) as source:
        released_slices = source.release()
        if next(released_slices, None):
            with suppress(StreamingQueryException):
                crashing_job.run(source.stream())
            for _ in released_slices:
                TelemetryIngest(spark, output).run(source.stream())
            # Restart once more with no new input.
            TelemetryIngest(spark, output).run(source.stream())
    return TelemetryIngest(spark, output).result()
