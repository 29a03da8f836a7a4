"""Live views of each node's load over arrival-time windows.

Each trigger appends partial aggregates per node and time slot, which are merged into windows at
read time. Windows are never finalized, so rows are counted regardless of delivery order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import exact
from fleetgauge.functions.times import seconds, slot_start
from fleetgauge.operators.readings import filter_named_nodes
from fleetgauge.plans.totals import Totals
from fleetgauge.sources.logs import TotalsLog
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.job import StreamJob

WINDOW_MINUTES = 5
PLAN_TOLERANCE_PERCENT = 10
EVICTION_LOOKAHEAD_BATCHES = 6

_OVERLOAD_CONDITION = f"vram_usage_percent > {policy.VRAM_OVERLOAD}"
_EVICTION_CONDITION = "kv_cache_evictions > 0"
_SLOT_KEY_SCHEMA = {"slot_start": "timestamp_ntz", "instance_id": "string"}
_SLOT_AGGREGATES_SCHEMA = {
    "peak_vram_usage": "double",
    "first_eviction_at": "timestamp_ntz",
}


class ArrivalSlotAggregator(StreamJob):
    """Maintains ``slots``: ``totals`` of rows matching ``wanted`` per node and ``slot_s`` seconds."""

    slot_s = 60
    wanted = "true"
    totals: Totals

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        column_types = dict.fromkeys([*self.totals.counts, *self.totals.sums], "bigint")
        column_types |= (
            dict.fromkeys(self.totals.decimals, exact.TOTAL_TYPE)
            | _SLOT_AGGREGATES_SCHEMA
        )
        self.slots = TotalsLog(
            spark, f"{output}/slots", _SLOT_KEY_SCHEMA, self.totals, column_types
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        filtered = filter_named_nodes(stream).filter(self.wanted)
        return filtered.withColumn("slot_start", slot_start("arrived_at", self.slot_s))

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        self.slots.add(batch, delivery)

    def _windows(self, start_col: str, min_offset: int, max_offset: int) -> DataFrame:
        """Aggregate slots ``min_offset`` through ``max_offset``, counted from each window start."""
        offsets_expr = f"explode(sequence({min_offset}, {max_offset}))"
        exploded = self.slots.table.read().withColumn("steps", F.expr(offsets_expr))
        exploded = exploded.withColumn(
            start_col, F.expr(f"slot_start - steps * {seconds(self.slot_s)}")
        )
        return self.totals.merge(exploded, start_col, "instance_id")


class SlidingLoad(ArrivalSlotAggregator):
    """Computes node load in five-minute windows sliding every minute. Flags sustained overload."""

    totals = Totals(
        counts={"readings": "true", "overloaded_readings": _OVERLOAD_CONDITION},
        sums={"kv_evictions": "kv_cache_evictions"},
        decimals={
            "vram": "vram_usage_percent",
            "queue": "request_queue_len",
            "ttft": "ttft_ms",
        },
    )

    def result(self) -> DataFrame:
        return self._windows("window_start", 0, WINDOW_MINUTES - 1).select(
            "window_start",
            "instance_id",
            "readings",
            exact.mean_from_totals("vram").alias("avg_vram_usage"),
            exact.mean_from_totals("queue").alias("avg_queue_len"),
            exact.mean_from_totals("ttft").alias("avg_ttft_ms"),
            "kv_evictions",
            "overloaded_readings",
            F.expr("2 * overloaded_readings > readings AS sustained"),
        )


class LoadAgainstPlan(ArrivalSlotAggregator):
    """Compares each node's VRAM usage per minute with its planned load from the inventory."""

    wanted = "vram_usage_percent IS NOT NULL"
    totals = Totals(
        counts={"readings": "true"}, decimals={"vram": "vram_usage_percent"}
    )

    def __init__(self, spark: SparkSession, output: str, inventory: DataFrame) -> None:
        super().__init__(spark, output)
        self._plans = inventory.selectExpr(
            "id AS instance_id",
            "round(100 * round(base_load, 4), 2) AS planned_percent",
        )

    def result(self) -> DataFrame:
        usage_per_minute = self.slots.read().select(
            "instance_id",
            F.col("slot_start").alias("minute_start"),
            "readings",
            exact.mean_from_totals("vram", 2).alias("avg_vram_usage"),
        )
        deviation = F.round(F.col("avg_vram_usage") - F.col("planned_percent"), 2)
        status = (
            F.when(deviation.isNull(), "unplanned")
            .when(deviation > PLAN_TOLERANCE_PERCENT, "over")
            .when(deviation < -PLAN_TOLERANCE_PERCENT, "under")
            .otherwise("on_plan")
        )
        return usage_per_minute.join(self._plans, "instance_id", "left").withColumn(
            "status", status
        )


class OverloadEvictions(ArrivalSlotAggregator):
    """Joins each overloaded batch of a node to the evictions in its subsequent batches."""

    slot_s = policy.BATCH_SECONDS
    wanted = f"{_OVERLOAD_CONDITION} OR {_EVICTION_CONDITION}"
    totals = Totals(
        counts={"evicting_readings": _EVICTION_CONDITION},
        sums={"kv_evictions": f"IF({_EVICTION_CONDITION}, kv_cache_evictions, 0)"},
        lowest={"first_eviction_at": f"IF({_EVICTION_CONDITION}, arrived_at, NULL)"},
        highest={"peak_vram_usage": "vram_usage_percent"},
    )

    def result(self) -> DataFrame:
        overloaded = (
            self.slots.read()
            .filter(F.col("peak_vram_usage") > policy.VRAM_OVERLOAD)
            .selectExpr("instance_id", "slot_start AS batch_start", "peak_vram_usage")
        )
        evictions = self._windows("batch_start", 1, EVICTION_LOOKAHEAD_BATCHES).drop(
            "peak_vram_usage"
        )
        joined = overloaded.join(evictions, ["instance_id", "batch_start"], "left")
        return joined.fillna({"evicting_readings": 0, "kv_evictions": 0})
