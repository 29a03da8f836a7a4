"""Base class for streaming jobs."""

import logging
import threading
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.sources.replay import Replay
from fleetgauge.sources.schemas import PERIOD, Schema
from fleetgauge.sources.tables import Delivery, Table

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that maintains tables in an output directory.

    Spark redelivers a micro-batch if the job stops before its checkpoint is written. To stay
    idempotent, every write identifies its micro-batch with a ``Delivery``, which a table commits
    only once. A job that writes several tables writes the one it also reads last, so that a
    retried micro-batch computes the same result as the first attempt.
    """

    input_table = "telemetry"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output)
        self._stop_requested = False
        self._between_writes = threading.Event()
        self._between_writes.set()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``write``."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        """Apply one micro-batch to the tables."""

    def finish(self) -> None:
        """Complete any pending work when the input ends or the job is stopped."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        interval_s: float | None = None,
    ) -> StreamingQuery:
        """Trigger every ``interval_s`` seconds, or if None, process the available data and stop."""
        writer = self.transform(stream).writeStream
        if interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_s} seconds")
        return writer.foreachBatch(self._deliver).start(
            checkpointLocation=checkpoint or f"{self.output}/checkpoint"
        )

    def run(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        interval_s: float | None = None,
    ) -> None:
        """Call ``start``, block until the input ends or a stop is requested, then ``finish``."""
        query = self.start(stream, checkpoint, interval_s)
        while not query.awaitTermination(timeout=1):
            if self._stop_requested:
                self._between_writes.wait()
                query.stop()
        self.finish()

    def request_stop(self) -> None:
        """Ask ``run`` to stop after the current micro-batch. Safe to call from a signal handler."""
        self._stop_requested = True

    def replay(
        self,
        data_dir: str,
        micro_batches: int = 1,
        rows_per_batch: int = 0,
        interval_s: float = 0,
    ) -> DataFrame:
        """Replay the input table through the job in arrival order and return the result.

        The table is split as described in ``Replay``, and a micro-batch starts at most every
        ``interval_s`` seconds. After a failure, the same call resumes from the checkpoint.
        """
        with self.open_replay(data_dir, micro_batches, rows_per_batch) as source:
            next_trigger_at = time.monotonic()
            for _ in source.release():
                time.sleep(max(next_trigger_at - time.monotonic(), 0))
                next_trigger_at = time.monotonic() + interval_s
                self.start(source.stream()).awaitTermination()
        self.finish()
        return self.result()

    def open_replay(
        self, data_dir: str, num_slices: int = 1, rows_per_slice: int = 0
    ) -> Replay:
        """Open the input table as a replay source, storing its progress next to the checkpoint."""
        replay_dir = f"{self.output}/replay"
        return Replay(
            self.spark,
            data_dir,
            self.input_table,
            replay_dir,
            num_slices,
            rows_per_slice,
        )

    def _table(self, name: str, schema: Schema, by_period: bool = False) -> Table:
        path = f"{self.output}/{name}"
        if by_period:
            return Table(self.spark, path, schema | PERIOD, "period")
        return Table(self.spark, path, schema)

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so the pair is unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        self._between_writes.clear()
        try:
            self.write(batch, Delivery(query_id, batch_id))
        finally:
            self._between_writes.set()
        elapsed = time.monotonic() - start_time
        _log.info(
            "%s wrote micro-batch %d in %.1f s", type(self).__name__, batch_id, elapsed
        )
