"""Event-time windows and sessions.

Node clocks can be skewed by hours. A watermark tracks the maximum event time across the stream, so
one fast clock would make every other node late. Instead, each reading is validated against its own
arrival time and merged into stored results that are never finalized. Rows may arrive out of order.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.times import period, seconds, slot_start
from fleetgauge.operators import batches
from fleetgauge.operators.batches import BATCH_TOTALS
from fleetgauge.operators.readings import (
    deduplicate_by_file,
    with_event_time_validation,
)
from fleetgauge.plans.scratch import cached
from fleetgauge.plans.totals import Totals
from fleetgauge.sources.logs import (
    TimePartitionedLog,
    TotalsLog,
    get_time_ranges,
    with_time_partition,
)
from fleetgauge.sources.schemas import MEASURES, NODE_AND_MODEL, REJECTED_TELEMETRY
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.job import StreamJob

_WINDOW_KEY = {"window_start": "timestamp_ntz"} | NODE_AND_MODEL

SESSIONS = {
    "instance_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "readings": "bigint",
    "peak_vram_usage": "double",
    "kv_evictions": "bigint",
    "requests_completed": "bigint",
}
_SESSION_TOTALS = Totals(
    counts={"readings": "true"},
    sums={
        "kv_evictions": "kv_cache_evictions",
        "requests_completed": "requests_completed",
    },
    lowest={"started_at": "reading_at"},
    highest={"ended_at": "reading_at", "peak_vram_usage": "vram_usage_percent"},
)


class EventTimeJob(StreamJob):
    """Passes each on-time reading to ``merge`` exactly once. Rejected rows go to ``set_aside``."""

    fields: list[str]

    def __init__(
        self, spark: SparkSession, output: str, tolerance_s: int = policy.LATE_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self.allowance_s = tolerance_s
        self.set_aside = self._table("set_aside", REJECTED_TELEMETRY)
        self._seen = TimePartitionedLog(
            spark, f"{output}/seen_files", {"file_id": "bigint"}
        )

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        validated = with_event_time_validation(batch, self.allowance_s)
        self.set_aside.append(validated.filter("reason IS NOT NULL"), delivery)
        on_time = validated.filter("reason IS NULL")
        readings = deduplicate_by_file(
            on_time, "instance_id", "arrived_at", "reading_at", *self.fields
        )
        # Duplicates of a file share an arrival time, so only this batch's time ranges are checked.
        time_ranges = get_time_ranges(with_time_partition(batch, "arrived_at"))
        with cached(
            self._seen.unseen(readings, ["file_id"], time_ranges)
        ) as new_readings:
            self.merge(new_readings, delivery)
            self._seen.append(
                with_time_partition(new_readings, "arrived_at"), time_ranges, delivery
            )

    @abstractmethod
    def merge(self, readings: DataFrame, delivery: Delivery) -> None:
        """Merge new readings into the stored results."""


class EventWindows(EventTimeJob):
    """Maintains ``windows``: batch measures per five-second event-time window, node and model."""

    fields = ["gpu_model", *batches.MEASURED_FIELDS]

    def __init__(
        self, spark: SparkSession, output: str, tolerance_s: int = policy.LATE_SECONDS
    ) -> None:
        super().__init__(spark, output, tolerance_s)
        column_types = MEASURES | batches.MERGE_STATE
        self.windows = TotalsLog(
            spark, f"{output}/windows", _WINDOW_KEY, BATCH_TOTALS, column_types
        )

    def merge(self, readings: DataFrame, delivery: Delivery) -> None:
        window_start = slot_start("reading_at", policy.BATCH_SECONDS)
        self.windows.add(readings.withColumn("window_start", window_start), delivery)

    def result(self) -> DataFrame:
        windows = batches.with_measures(self.windows.read())
        return windows.select(*_WINDOW_KEY, "readings", *MEASURES)


class NodeSessions(EventTimeJob):
    """Maintains ``sessions``: each node's readings, sessionized on gaps longer than ``gap_s``.

    Sessions are partitioned by the period in which they end, so completed ones are not rewritten.
    """

    fields = ["vram_usage_percent", "kv_cache_evictions", "requests_completed"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tolerance_s: int = policy.LATE_SECONDS,
        gap_s: int = policy.OUTAGE_SECONDS,
    ) -> None:
        super().__init__(spark, output, tolerance_s)
        self.gap_s = gap_s
        self.sessions = self._table("sessions", SESSIONS, by_period=True)

    def merge(self, readings: DataFrame, delivery: Delivery) -> None:
        min_period_expr = period(f"min(reading_at) - {seconds(self.gap_s)}")
        (min_period,) = readings.agg(min_period_expr).first()
        if min_period is None:
            return
        affected_partitions = [
            name for name in self.sessions.partitions() if name >= min_period
        ]
        # Readings in the same gap-length slot always share a session, so pre-aggregating reduces
        # even the hottest key to a few rows per minute before the sort.
        partial_sessions = _SESSION_TOTALS.of(
            readings, "instance_id", slot_start("reading_at", self.gap_s)
        )
        stored = self.sessions.read(affected_partitions)
        sessions = self._joined(
            stored.select(*SESSIONS).union(partial_sessions.select(*SESSIONS))
        )
        sessions = sessions.withColumn("period", period("ended_at"))
        self.sessions.replace_partitions(
            sessions, delivery, cleared=affected_partitions
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select(*SESSIONS)

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        node_window = Window.partitionBy("instance_id").orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            node_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_sessions.withColumn(
            "opens", F.expr(f"started_at - {seconds(self.gap_s)}") > max_prior_end
        )
        numbered = flagged.withColumn("session", F.count_if("opens").over(node_window))
        return _SESSION_TOTALS.merge(numbered, "instance_id", "session")
