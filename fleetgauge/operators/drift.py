"""Detect sustained latency drift per node with a one-sided cumulative sum (CUSUM).

A node's CUSUM (the ``debt`` field) accumulates time to first token minus the allowance, is floored
at zero, and resets after each alarm. Window functions cannot express this recurrence, so Spark
folds over sorted, bounded-size chunks of each node's rows.

Nodes that span multiple chunks are still processed in parallel. A Python function first summarizes
each chunk as a mapping from any initial CUSUM to the final one. These small summaries are then
applied sequentially to obtain each chunk's actual initial CUSUM.
"""

import math
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.operators.readings import NODE_KEY, filter_named_nodes
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import join_lookup, without

CUSUM_LIMIT_MS = 3000
CHUNK_ROWS = 8192

# CUSUM values are fixed-point integers in units of 1e-9 ms, which keeps the arithmetic exact.
_DECIMALS = 9
_SCALE_FACTOR = 10**_DECIMALS

_ALARM_TYPE = "struct<id: bigint, avg_ttft_ms: double, place: bigint, debt: bigint>"
_STATE_TYPE = f"struct<place: bigint, debt: bigint, alarms: array<{_ALARM_TYPE}>>"

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_drift_alarms(
    history: DataFrame,
    allowance_ms: int = policy.TTFT_ALLOWANCE_MS,
    limit_ms: int = CUSUM_LIMIT_MS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Emit an alarm whenever a node's CUSUM exceeds ``limit_ms``, with the row count since the last."""
    limit = limit_ms * _SCALE_FACTOR
    # All deltas beyond the limit have the same effect, so clamp them to avoid integer overflow.
    clamped_delta = (
        f"greatest(least(avg_ttft_ms - {allowance_ms}, {limit_ms + 1}), -{limit_ms})"
    )
    step = f"struct(id, bigint(rint({clamped_delta} * {_SCALE_FACTOR})) AS change, avg_ttft_ms) AS step"
    df = (
        filter_named_nodes(history)
        .dropna(subset="avg_ttft_ms")
        .selectExpr("id", "instance_id", step)
    )
    steps = F.sort_array(F.collect_list("step")).alias("steps")

    multi_chunk_nodes = materialize(
        df.groupBy(NODE_KEY).count().filter(F.col("count") > chunk_rows)
    )
    has_multi_chunk_nodes = not multi_chunk_nodes.isEmpty()
    single_chunk_df = (
        without(df, multi_chunk_nodes, NODE_KEY) if has_multi_chunk_nodes else df
    )
    alarms = (
        single_chunk_df.groupBy(NODE_KEY)
        .agg(steps)
        .select(
            "instance_id",
            F.explode(F.array(_fold_alarms(F.lit(0), limit))).alias("alarms"),
        )
        .select(
            "instance_id",
            F.posexplode(_with_previous_position("alarms")).alias("before", "alarm"),
        )
        .selectExpr("instance_id", "alarm.*", "before + 1L AS alarm_no")
    )
    if has_multi_chunk_nodes:
        multi_chunk_df = join_lookup(df, multi_chunk_nodes, NODE_KEY)
        order = SplitOrder.fit(multi_chunk_df, NODE_KEY, ["id"])
        chunk = F.expr(f"(place - 1) div {chunk_rows} AS chunk")
        chunks = materialize(
            order.number(multi_chunk_df, "place").groupBy(*NODE_KEY, chunk).agg(steps)
        )
        chunk_alarms = materialize(
            chunks.join(_compute_initial_cusums(chunks, limit), [*NODE_KEY, "chunk"])
            .select(
                "instance_id", "chunk", F.inline(_fold_alarms(F.col("opening"), limit))
            )
            .withColumn("place", F.expr(f"place + chunk * {chunk_rows}"))
        )
        numbered_alarms = order.number(
            order.previous(chunk_alarms, previous_place="place"), "alarm_no"
        )
        alarms = alarms.union(numbered_alarms.select(*alarms.columns))
    return alarms.selectExpr(
        "id",
        "instance_id",
        "alarm_no",
        f"round(debt / {_SCALE_FACTOR} + avg_ttft_ms - {allowance_ms}, {_DECIMALS}) AS debt_ms",
        "place - nvl(previous_place, 0) AS rows_taken",
    )


def summarize_cusum_block(
    deltas: Iterable[int], limit: int
) -> tuple[int, list[int], list[int]]:
    """Summarize a block's effect on any initial CUSUM in one pass, without buffering rows.

    A CUSUM that never resets to zero changes by the block's total. Otherwise its first reset is
    at a new maximum or minimum of the prefix sum, after which the initial value is irrelevant.
    Returns the total, the prefix sum at each extremum, and the final CUSUM for a reset at each.
    """
    total, min_sum, max_sum = 0, math.inf, -math.inf
    extrema: list[int] = []
    # Distinct CUSUM states, highest first, as (prefix sum at the last reset, originating extrema).
    # States that reset on the same row are merged.
    states: deque[tuple[int, list[int]]] = deque()
    for delta in deltas:
        total += delta
        reset_groups = []
        while states and total - states[0][0] > limit:
            reset_groups.append(states.popleft()[1])
        while states and total <= states[-1][0]:
            reset_groups.append(states.pop()[1])
        if max_sum - min_sum <= limit and not min_sum <= total <= max_sum:
            min_sum = min(min_sum, total)
            max_sum = max(max_sum, total)
            extrema.append(total)
            reset_groups.append([total])
        if reset_groups:
            *smaller, largest = sorted(reset_groups, key=len)
            largest.extend(chain(*smaller))
            states.append((total, largest))
    final_cusums = {
        extremum: total - reset_sum
        for reset_sum, origins in states
        for extremum in origins
    }
    return total, extrema, [final_cusums[extremum] for extremum in extrema]


def apply_cusum_block(
    initial: int, total: int, extrema: list[int], final_cusums: list[int], limit: int
) -> int:
    """Return the CUSUM after a block, given its initial value and ``summarize_cusum_block`` output."""
    after_reset = (
        final
        for extremum, final in zip(extrema, final_cusums)
        if not 0 < initial + extremum <= limit
    )
    return next(after_reset, initial + total)


def _fold_alarms(initial: Column, limit: int) -> Column:
    """Fold ``steps`` into alarms, each with its position (``place``) and prior CUSUM (``debt``)."""

    def update_state(state: Column, step: Column) -> Column:
        position = state["place"] + 1
        cusum = F.greatest(state["debt"] + step["change"], F.lit(0))
        alarm = _named_struct(
            id=step["id"],
            avg_ttft_ms=step["avg_ttft_ms"],
            place=position,
            debt=state["debt"],
        )
        updated_alarms = F.concat(state["alarms"], F.array(alarm))
        alarm_state = _named_struct(
            place=position, debt=F.lit(0), alarms=updated_alarms
        )
        normal_state = _named_struct(place=position, debt=cusum, alarms=state["alarms"])
        return F.when(cusum > limit, alarm_state).otherwise(normal_state)

    initial_state = F.struct(F.lit(0), initial, F.array()).cast(_STATE_TYPE)
    return F.aggregate(
        "steps", initial_state, update_state, lambda state: state["alarms"]
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _with_previous_position(alarms_col: str) -> Column:
    return F.transform(
        alarms_col,
        lambda alarm, i: alarm.withField(
            "previous_place", F.get(alarms_col, i - 1)["place"]
        ),
    )


def _compute_initial_cusums(chunks: DataFrame, limit: int) -> DataFrame:
    """Compute the CUSUM before the first row of each chunk of a multi-chunk node."""
    key_schema = "instance_id string, chunk bigint"

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, deltas in enumerate(batch["changes"]):
                summary = zip(
                    ("total", "turns", "ends"),
                    summarize_cusum_block(deltas.as_py(), limit),
                )
                keys = batch.slice(row_index, 1).drop_columns("changes").to_pydict()
                yield pa.record_batch(keys | {name: [value] for name, value in summary})

    def propagate_cusums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cusum = 0
        for batch in batches:
            initial_cusums = []
            for chunk, *summary in zip(*batch.columns[1:]):
                initial_cusums.append(cusum if chunk.as_py() else 0)
                cusum = apply_cusum_block(
                    initial_cusums[-1], *[field.as_py() for field in summary], limit
                )
            yield batch.select([0, 1]).append_column(
                "opening", pa.array(initial_cusums, pa.int64())
            )

    return (
        chunks.selectExpr("instance_id", "chunk", "steps.change AS changes")
        .mapInArrow(
            summarize_chunks,
            f"{key_schema}, total bigint, turns array<bigint>, ends array<bigint>",
        )
        .repartition("instance_id")
        .sortWithinPartitions("instance_id", "chunk")
        .mapInArrow(propagate_cusums, f"{key_schema}, opening bigint")
    )
