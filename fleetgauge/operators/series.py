"""Per-node time series: time weighting, outages, resampling, downsampling and smoothing."""

import math
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    ceil_to_interval,
    seconds,
    seconds_between,
    slot_start,
)
from fleetgauge.operators.readings import (
    NODE_KEY,
    TIME_ORDER,
    order_by_id,
    filter_named_nodes,
    filter_timestamped_readings,
)
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import get_last_row
from fleetgauge.plans.skew import HotKeys

MAX_HOLD_SECONDS = 5
MAX_CLOCK_ERROR_SECONDS = 24 * 3600
MAX_FILL_SECONDS = 60
CHART_POINTS = 60
SMOOTHING = 0.2

_RESAMPLED_FIELDS = ("vram_usage_percent", "ttft_ms", "throughput_tokens_s")

# Orders of magnitude by which the smoothing weights may decay within one chunk of rows.
_CHUNK_DECADES = 30


def compute_time_weighted_usage(
    telemetry: DataFrame, max_hold_s: int = MAX_HOLD_SECONDS
) -> DataFrame:
    """Compute tokens served and seconds spent overloaded or idle for each node.

    Each reading is weighted by the time until the next one, capped at ``max_hold_s``. A row
    followed by its duplicate has zero duration, so no separate deduplication pass is needed.
    """
    rows = filter_timestamped_readings(telemetry).select(
        *NODE_KEY, *TIME_ORDER, "throughput_tokens_s", "vram_usage_percent"
    )
    order = SplitOrder.around(
        HotKeys.find(filter_named_nodes(telemetry), NODE_KEY), rows, TIME_ORDER
    )
    gap_micros = F.coalesce(micros_between("reading_at", "next_at"), F.lit(0))
    weights = {
        "covered_s": "1",
        "tokens": "nvl(throughput_tokens_s, 0)",
        "overload_s": f"IF(vram_usage_percent > {policy.VRAM_OVERLOAD}, 1, 0)",
        "idle_s": f"IF(vram_usage_percent < {policy.VRAM_IDLE}, 1, 0)",
    }
    integrals = [
        F.expr(f"sum(double(hold) * {weight}) / {MICROS_PER_SECOND} AS {name}")
        for name, weight in weights.items()
    ]
    return (
        order.following(
            order.hot.thinned(rows), next_at="reading_at", next_file="file_id"
        )
        .withColumn("hold", F.least(gap_micros, F.lit(max_hold_s * MICROS_PER_SECOND)))
        .groupBy("instance_id")
        .agg(F.expr("count_if(NOT file_id <=> next_file) AS readings"), *integrals)
    )


def availability(
    telemetry: DataFrame, max_gap_s: int = policy.OUTAGE_SECONDS
) -> DataFrame:
    """Compute each node's outages (gaps longer than ``max_gap_s``) and uptime fraction.

    An outage can't fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled. That is two rows a minute even for the hottest key.
    """
    bucket_bounds = (
        filter_timestamped_readings(telemetry)
        .filter(f"abs(reading_at - arrived_at) <= {seconds(MAX_CLOCK_ERROR_SECONDS)}")
        .groupBy("instance_id", slot_start("reading_at", max_gap_s))
        .agg(
            F.min("reading_at").alias("first_at"), F.max("reading_at").alias("last_at")
        )
    )
    node_window = Window.partitionBy("instance_id").orderBy("first_at")
    outage_micros = f"IF(pause > {max_gap_s * MICROS_PER_SECOND}, pause, 0)"
    node_outages = (
        bucket_bounds.withColumn("quiet_since", F.lag("last_at").over(node_window))
        .withColumn("pause", micros_between("quiet_since", "first_at"))
        .groupBy("instance_id")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.expr(f"count_if({outage_micros} > 0) AS outages"),
            F.expr(f"sum({outage_micros}) / {MICROS_PER_SECOND} AS outage_s"),
            F.expr(f"max({outage_micros}) / {MICROS_PER_SECOND} AS longest_outage_s"),
        )
    )
    downtime_fraction = F.try_divide("outage_s", seconds_between("first_at", "last_at"))
    return node_outages.withColumn(
        "availability", 1 - F.coalesce(downtime_fraction, F.lit(0))
    )


def resample(
    telemetry: DataFrame,
    step_s: int = policy.BATCH_SECONDS,
    max_age_s: int = MAX_FILL_SECONDS,
) -> DataFrame:
    """Resample each node to a fixed interval, forward-filling readings under ``max_age_s`` old.

    Only the last reading before a tick can be emitted, so readings are first reduced to one per
    node and tick. The per-node sort then scales with the time range, not with the event rate.
    """
    rows = filter_timestamped_readings(telemetry).select(
        "instance_id",
        ceil_to_interval("reading_at", step_s).alias("first_tick"),
        *TIME_ORDER,
        *_RESAMPLED_FIELDS,
    )
    latest_per_tick = get_last_row(rows, ["instance_id", "first_tick"], TIME_ORDER)
    next_reading_tick = F.lead("first_tick").over(
        Window.partitionBy("instance_id").orderBy("first_tick")
    )
    valid_until = F.least(
        next_reading_tick, F.expr(f"reading_at + {seconds(max_age_s)}")
    )
    return (
        latest_per_tick.withColumn("ends", valid_until)
        .withColumn("ticks", F.ceil(seconds_between("first_tick", "ends") / step_s))
        .filter("ticks > 0")
        .withColumn("step", F.expr("explode(sequence(0, ticks - 1))"))
        .withColumn("tick", F.expr(f"first_tick + {seconds(step_s)} * step"))
        .withColumn("age_s", seconds_between("reading_at", "tick"))
        .select("instance_id", "tick", "file_id", *_RESAMPLED_FIELDS, "age_s")
    )


def downsample(history: DataFrame, max_points: int = CHART_POINTS) -> DataFrame:
    """Downsample each node to at most ``max_points`` equal-count buckets, keeping min/max VRAM."""
    rows, order = order_by_id(
        filter_named_nodes(history), "peak_vram_usage", "avg_throughput", "avg_ttft_ms"
    )
    bucket = F.expr(f"int((place - 1) * least(size, {max_points}) div size) + 1")
    return (
        order.number(rows, "place", size="size")
        .groupBy("instance_id", bucket.alias("point"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("peak_vram_usage").alias("min_vram"),
            F.max("peak_vram_usage").alias("max_vram"),
            F.avg("avg_throughput").alias("avg_throughput"),
            F.avg("avg_ttft_ms").alias("avg_ttft_ms"),
        )
    )


def smoothed_vram(history: DataFrame, alpha: float = SMOOTHING) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of each node's VRAM usage.

    The recurrence is ``alpha * value + (1 - alpha) * previous result``. With d = 1 - alpha,
    result i is d^i times a running sum of values scaled by d^-j. Rows are split into chunks small
    enough that this factor does not overflow. Each chunk's sum is then carried over to later
    chunks until its decayed weight underflows a double.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie between 0 and 1")
    decay = f"{1 - alpha!r}D"
    chunk_size = math.ceil(-_CHUNK_DECADES / math.log10(1 - alpha))
    max_carry_chunks = math.ceil(-sys.float_info.min_10_exp / _CHUNK_DECADES)

    rows, order = order_by_id(
        filter_named_nodes(history).dropna(subset="avg_vram_usage"), "avg_vram_usage"
    )
    rows = order.running(
        rows,
        sums={"place": F.lit(1)},
        maxima={"highest": "avg_vram_usage", "minus_lowest": -F.col("avg_vram_usage")},
    )
    rows = rows.selectExpr(
        "*", f"place div {chunk_size} AS chunk", f"place % {chunk_size} AS step"
    )
    scaled_sql = f"IF(place = 1, 1, {alpha!r}D) * avg_vram_usage * pow({decay}, -step)"
    rows = rows.withColumn("scaled", F.expr(scaled_sql))
    carryover = (
        rows.groupBy("instance_id", "chunk")
        .agg(F.sum("scaled").alias("scaled"), F.max("step").alias("last_step"))
        .filter(f"last_step = {chunk_size - 1}")
        .withColumn("ahead", F.expr(f"explode(sequence(1, {max_carry_chunks}))"))
        .selectExpr(
            "instance_id",
            "chunk + ahead AS chunk",
            f"scaled * pow({decay}, ahead * {chunk_size}) AS scaled",
            "-ahead AS step",
        )
    )
    chunk_window = Window.partitionBy("instance_id", "chunk").orderBy("step")
    running_sum = F.sum("scaled").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(carryover, allowMissingColumns=True)
        .withColumn("smoothed", running_sum * F.expr(f"pow({decay}, step)"))
        .filter("id IS NOT NULL")
        .selectExpr(
            "id",
            "instance_id",
            "avg_vram_usage",
            "least(highest, greatest(-minus_lowest, smoothed)) AS smoothed_vram",
        )
    )
