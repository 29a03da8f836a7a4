"""Jobs with small per-node state: latest reading, open alert and last-seen time.

A per-key state function would put all of a micro-batch's rows for a node into one task. These
jobs store their state in a table instead, and merge it with each micro-batch using aggregations
and split windows. All except ``LatestState`` require micro-batches in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.health import vram_severity
from fleetgauge.functions.text import default_if_empty
from fleetgauge.functions.times import period, seconds, slot_start
from fleetgauge.operators.readings import (
    ARRIVAL_ORDER,
    NODE_KEY,
    TIME_ORDER,
    filter_named_nodes,
    filter_timestamped_readings,
)
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import get_first_row, get_last_row
from fleetgauge.plans.scratch import cached
from fleetgauge.plans.skew import without
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.job import StreamJob

_LATEST_READING_SCHEMA = {
    "instance_id": "string",
    "reading_at": "timestamp_ntz",
    "file_id": "bigint",
    "gpu_model": "string",
    "vram_usage_percent": "double",
    "kv_cache_hit_rate": "double",
    "ttft_ms": "double",
    "throughput_tokens_s": "bigint",
}
LATEST_STATE_SCHEMA = _LATEST_READING_SCHEMA | {"severity": "string"}
TRANSITIONS_SCHEMA = {
    "file_id": "bigint",
    "instance_id": "string",
    "arrived_at": "timestamp_ntz",
    "vram_usage_percent": "double",
    "transition": "string",
    "alert_no": "bigint",
}
INACTIVITY_ALERTS_SCHEMA = {
    "instance_id": "string",
    "last_heard_at": "timestamp_ntz",
    "alert_at": "timestamp_ntz",
    "resumed_at": "timestamp_ntz",
}
FIRST_SEEN_SCHEMA = {
    "name": "string",
    "file_id": "bigint",
    "first_seen_at": "timestamp_ntz",
    "gpu_model": "string",
}
_LAST_SEEN_SCHEMA = {
    "instance_id": "string",
    "last_heard_at": "timestamp_ntz",
    "silent": "boolean",
}


class LatestState(StreamJob):
    """Upserts each node's latest reading into ``state``.

    Late files can't overwrite newer state, and future-dated readings can't block later updates.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.state = self._table("state", LATEST_STATE_SCHEMA)

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        readings = filter_timestamped_readings(batch).filter(
            f"reading_at - arrived_at <= {seconds(policy.LATE_SECONDS)}"
        )
        combined = (
            self.state.read()
            .select(*_LATEST_READING_SCHEMA)
            .union(readings.select(*_LATEST_READING_SCHEMA))
        )
        latest = get_last_row(combined, NODE_KEY, TIME_ORDER)
        new_state = latest.withColumn("severity", vram_severity("vram_usage_percent"))
        self.state.replace(new_state, delivery)

    def result(self) -> DataFrame:
        return self.state.read()


class AlertTransitions(StreamJob):
    """Appends to ``transitions`` when a VRAM alert is raised or cleared.

    An alert is raised at the critical threshold and cleared only below the high threshold. This
    hysteresis prevents flapping when a node's usage fluctuates around either one.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.transitions = self._table("transitions", TRANSITIONS_SCHEMA)
        self._last = self._table("last_transitions", TRANSITIONS_SCHEMA)

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        if self._last.has(delivery):
            return
        transition_expr = f"""CASE WHEN vram_usage_percent >= {policy.VRAM_CRITICAL} THEN 'raised'
                           WHEN vram_usage_percent < {policy.VRAM_HIGH} THEN 'cleared' END"""
        readings = filter_named_nodes(batch).select(
            *NODE_KEY, *ARRIVAL_ORDER, "vram_usage_percent"
        )
        classified = readings.selectExpr(
            "*", f"{transition_expr} AS transition", "true AS is_new"
        )
        candidates = classified.filter("transition IS NOT NULL")
        order = SplitOrder.fit(candidates, NODE_KEY, ["is_new", *ARRIVAL_ORDER])

        # A node's last transition sorts before its new readings and seeds the running alert count.
        # A duplicate row repeats the previous state, so it is dropped like any other unchanged row.
        last_transitions = self._last.read()
        df = last_transitions.withColumn("is_new", F.lit(False))
        df = df.unionByName(order.hot.thinned(candidates), allowMissingColumns=True)
        df = order.previous(df, before="transition")
        df = df.filter("NOT is_new OR transition != nvl(before, 'cleared')")
        with_alert_counts = order.running(
            df,
            sums={"alerts": F.expr("nvl(alert_no, IF(transition = 'raised', 1, 0))")},
        )
        new_transitions = with_alert_counts.filter("is_new").withColumn(
            "alert_no", F.col("alerts")
        )
        with cached(new_transitions.select(*TRANSITIONS_SCHEMA)) as new_transitions:
            self.transitions.append(new_transitions, delivery)
            self._last.replace(
                get_last_row(
                    last_transitions.union(new_transitions), NODE_KEY, ARRIVAL_ORDER
                ),
                delivery,
            )

    def result(self) -> DataFrame:
        return self.transitions.read()


class SilenceAlerts(StreamJob):
    """Upserts into ``silences`` when a node exceeds the inactivity timeout and when it resumes.

    The stream's latest arrival is the current time, so catching up after downtime raises no alerts.
    """

    def __init__(
        self, spark: SparkSession, output: str, timeout_s: int = policy.SILENCE_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self.silence_s = timeout_s
        self.silences = self._table(
            "silences", INACTIVITY_ALERTS_SCHEMA, by_period=True
        )
        self._last_heard = self._table("last_heard", _LAST_SEEN_SCHEMA)

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        if self._last_heard.has(delivery):
            return
        # No gap within a timeout-length slot can exceed the timeout, so each slot's first and last
        # arrivals suffice. Rows without a node name are kept because they also advance stream time.
        activity = batch.groupBy(
            "instance_id", slot_start("arrived_at", self.silence_s)
        ).agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_heard_at"),
        )
        prior_state = self._last_heard.read().withColumn(
            "first_at", F.col("last_heard_at")
        )
        spans = prior_state.union(
            activity.withColumn("silent", F.lit(False)).select(*prior_state.columns)
        )
        node_window = Window.partitionBy(*NODE_KEY).orderBy(
            "last_heard_at", F.desc("silent")
        )
        with cached(
            spans.withColumn("resumed_at", F.lead("first_at").over(node_window))
        ) as spans:
            stream_time = spans.agg(F.max("last_heard_at")).scalar()
            spans = spans.selectExpr(
                "*", f"last_heard_at + {seconds(self.silence_s)} AS alert_at"
            )
            timed_out = F.coalesce("resumed_at", stream_time) > F.col("alert_at")
            updates = (
                filter_named_nodes(spans)
                .filter(timed_out)
                .filter("resumed_at IS NOT NULL OR NOT silent")
            )
            updates = updates.withColumn("period", period("last_heard_at", minutes=60))
            self.silences.upsert(updates, ["instance_id", "last_heard_at"], delivery)
            new_state = spans.filter("resumed_at IS NULL").withColumn(
                "silent", timed_out
            )
            self._last_heard.replace(new_state, delivery)

    def result(self) -> DataFrame:
        return self.silences.read().select(*INACTIVITY_ALERTS_SCHEMA)


class FirstSeenNodes(StreamJob):
    """Appends the first row of each node not in the history to ``announcements``, exactly once."""

    def __init__(self, spark: SparkSession, output: str, history: DataFrame) -> None:
        super().__init__(spark, output)
        self.announcements = self._table("announcements", FIRST_SEEN_SCHEMA)
        self._known = self._table("known_names", {"name": "string"})
        node_names = (
            filter_named_nodes(history).selectExpr("instance_id AS name").distinct()
        )
        self._known.append(node_names, Delivery("history"))

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        candidates = batch.select(
            default_if_empty("instance_id", policy.UNNAMED_LABEL).alias("name"),
            "file_id",
            F.col("arrived_at").alias("first_seen_at"),
            "gpu_model",
        )
        first_rows = get_first_row(candidates, ["name"], ["first_seen_at", "file_id"])
        known_names = self._known.read().union(self.announcements.read().select("name"))
        self.announcements.append(without(first_rows, known_names, ["name"]), delivery)

    def result(self) -> DataFrame:
        return self.announcements.read()
