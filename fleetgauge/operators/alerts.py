"""Historical analysis of memory alerts: episodes, pre-onset windows and threshold sweeps."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions import health
from fleetgauge.functions.times import seconds, slot_start
from fleetgauge.operators.readings import (
    NODE_KEY,
    TIME_ORDER,
    order_by_id,
    filter_named_nodes,
    filter_timestamped_readings,
    with_parsed_timestamp,
)
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.skew import HotKeys

SWEPT_THRESHOLDS = range(80, 101)
EPISODE_GAP_SECONDS = 60
PRE_ONSET_SECONDS = 60

EPISODE_KINDS = {
    "overload": health.OVERLOADED,
    "eviction": health.EVICTING,
    "idle": health.IDLE,
}

_PRE_ONSET_MEANS = {
    "avg_vram_usage": "vram_usage_percent",
    "avg_queue_len": "request_queue_len",
    "avg_ttft_ms": "ttft_ms",
}
_PRE_ONSET_FIELDS = [*_PRE_ONSET_MEANS.values(), "kv_cache_evictions"]


def sweep_thresholds(
    history: DataFrame, thresholds: Sequence[int] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Count the alerts each memory threshold would have raised, in one pass over the history."""
    df, order = order_by_id(
        filter_named_nodes(history).dropna(subset="peak_vram_usage"), "peak_vram_usage"
    )
    count_exprs, summary_exprs = [], []
    for threshold in thresholds:
        is_alerting = f"peak_vram_usage >= {threshold}"
        count_exprs += [
            F.expr(f"count_if({is_alerting}) AS rows_{threshold}"),
            F.expr(
                f"count_if({is_alerting} AND (before >= {threshold}) IS NOT TRUE) AS alerts_{threshold}"
            ),
        ]
        summary_exprs.append(f"""struct({threshold} AS threshold,
                       nvl(sum(rows_{threshold}), 0) AS alerting_rows,
                       count_if(rows_{threshold} > 0) AS alerted_nodes,
                       nvl(sum(alerts_{threshold}), 0) AS alerts)""")
    node_counts_df = (
        order.previous(df, before="peak_vram_usage")
        .groupBy("instance_id")
        .agg(*count_exprs)
    )
    return (
        node_counts_df.selectExpr(f"array({', '.join(summary_exprs)}) AS outcomes")
        .select(F.inline("outcomes"))
        .withColumn("alert_minutes", F.col("alerting_rows") / policy.BATCHES_PER_MINUTE)
    )


def detect_episodes(history: DataFrame, gap_s: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Sessionize each node's history into contiguous overload, eviction and idle episodes."""
    conditions = [f"({sql}) IS TRUE AS {kind}" for kind, sql in EPISODE_KINDS.items()]
    df = (
        with_parsed_timestamp(filter_named_nodes(history), "last_update_time", "at")
        .filter("at IS NOT NULL")
        .selectExpr(
            "id",
            *NODE_KEY,
            "at",
            "peak_vram_usage",
            "kv_evictions_in_batch",
            *conditions,
        )
    )
    order = SplitOrder.around(
        HotKeys.find(filter_named_nodes(history), NODE_KEY), df, ["at", "id"]
    )
    is_within_gap = f"at <= before.at + {seconds(gap_s)}"
    start_conditions = {
        kind: f"{kind} AND (before.{kind} AND {is_within_gap}) IS NOT TRUE"
        for kind in EPISODE_KINDS
    }
    df = order.previous(df, before=F.struct("at", *EPISODE_KINDS))
    df = order.running(
        df.filter(" OR ".join(EPISODE_KINDS)),
        sums={
            f"{kind}_no": F.expr(f"int({sql})")
            for kind, sql in start_conditions.items()
        },
    )
    memberships = [
        F.expr(
            f"struct('{kind}' AS kind, {kind} AS member, {sql} AS starts, {kind}_no AS episode)"
        )
        for kind, sql in start_conditions.items()
    ]
    episodes_df = (
        df.select("*", F.inline(F.array(*memberships)))
        .filter("member")
        .groupBy("instance_id", "kind", "episode")
        .agg(
            F.expr("max(id) FILTER (WHERE starts) AS first_id"),
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            F.count("*").alias("record_count"),
            (F.count("*") / policy.BATCHES_PER_MINUTE).alias("duration_min"),
            F.max("peak_vram_usage").alias("peak_vram_usage"),
            F.sum("kv_evictions_in_batch").alias("kv_evictions"),
        )
    )
    return episodes_df.select(
        "kind",
        "first_id",
        "instance_id",
        "started_at",
        "ended_at",
        "record_count",
        "duration_min",
        "peak_vram_usage",
        "kv_evictions",
    )


def summarize_pre_onset_windows(
    telemetry: DataFrame, window_s: int = PRE_ONSET_SECONDS
) -> DataFrame:
    """Summarize a node's ``window_s`` seconds before each crossing of the critical VRAM threshold.

    With time bucketed into slots of that length, each window is the tail of one slot plus the head
    of the next. Two marker rows per onset read these from reverse and forward running sums, so
    the cost stays linear however many windows overlap.
    """
    valid_df = filter_named_nodes(telemetry).dropna(subset="vram_usage_percent")
    readings_df = filter_timestamped_readings(valid_df).select(
        "instance_id", *TIME_ORDER, *_PRE_ONSET_FIELDS
    )
    splits = HotKeys.find(valid_df, NODE_KEY).divide(
        readings_df.withColumn("is_reading", F.lit(True))
    )
    return reduce(
        DataFrame.union,
        [_aggregate_pre_onset_windows(*split, window_s) for split in splits],
    )


def _aggregate_pre_onset_windows(
    df: DataFrame, hot_keys: HotKeys, window_s: int
) -> DataFrame:
    # Marker rows sort before readings with the same timestamp.
    order = SplitOrder.around(hot_keys, df, ["reading_at", "is_reading", "file_id"])
    threshold = policy.VRAM_CRITICAL
    is_onset = (
        f"vram_usage_percent >= {threshold} AND (before >= {threshold}) IS NOT TRUE"
    )
    roles = f"IF({is_onset}, array('reading', 'head', 'tail'), array('reading'))"
    onset = "struct(file_id, instance_id, reading_at AS onset_at, vram_usage_percent)"
    events_df = (
        order.previous(
            hot_keys.spread(df, "file_id").distinct(), before="vram_usage_percent"
        )
        .withColumn("role", F.explode(F.expr(roles)))
        .selectExpr(
            "instance_id",
            "file_id",
            "role = 'head' AS is_head",
            "role = 'reading' AS is_reading",
            f"IF(role = 'tail', reading_at - {seconds(window_s)}, reading_at) AS reading_at",
            f"IF(role = 'reading', NULL, {onset}) AS onset",
            *[
                f"IF(role = 'reading', {field}, NULL) AS {field}"
                for field in _PRE_ONSET_FIELDS
            ],
        )
    )
    events_df = order.settled(order.in_blocks(events_df))
    events_df = events_df.withColumn("slot", slot_start("reading_at", window_s))
    sum_cols = {"evictions": F.col("kv_cache_evictions")}
    for field in _PRE_ONSET_MEANS.values():
        sum_cols[f"{field}_sum"] = F.col(field)
        sum_cols[f"{field}_count"] = F.expr(f"int({field} IS NOT NULL)")

    slot_order = order.subdivided("slot")
    events_df = slot_order.running(
        events_df, sums={f"head_{name}": col for name, col in sum_cols.items()}
    )
    events_df = slot_order.reversed().running(
        events_df, sums={f"tail_{name}": col for name, col in sum_cols.items()}
    )
    totals_df = (
        events_df.filter("onset IS NOT NULL")
        .groupBy("instance_id", "onset")
        .agg(
            *[
                F.expr(f"sum(IF(is_head, head_{name}, tail_{name})) AS {name}")
                for name in sum_cols
            ]
        )
    )
    return totals_df.selectExpr(
        "onset.*",
        "vram_usage_percent_count AS lead_readings",
        *[
            f"try_divide({f}_sum, {f}_count) AS {alias}"
            for alias, f in _PRE_ONSET_MEANS.items()
        ],
        "evictions AS kv_evictions",
    )
