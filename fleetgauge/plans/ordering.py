"""Skew-tolerant window functions.

A standard window sends each group to one task, and a single node name can account for a third
of the fleet. ``SplitOrder`` range-partitions such groups into blocks, evaluates the window per
block, and passes each block only what it needs from the others: their aggregates or their
boundary rows. Results match the standard window for any choice of boundaries. Groups that fit
in one task are not split, and without hot keys the plan is a standard window.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import HotKeys, key_hash

Columns = Mapping[str, Column | str]

_SAMPLES_PER_BLOCK = 24
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

_block_names = (f"_block{number}" for number in itertools.count())


@dataclass(frozen=True, eq=False)
class SplitOrder:
    """A per-group row ordering, with range boundaries that split hot groups into blocks.

    Methods accept any DataFrame that has the key and order columns. They keep the helper column
    named by ``block`` in their result, so chained calls need no additional shuffle.
    """

    hot: HotKeys
    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str
    block_of_row: Column
    ascending: bool = True

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SplitOrder":
        """Choose block boundaries that balance ``df``. Without keys, all rows form one group."""
        return cls.around(HotKeys.find(df, keys), df, order_by)

    @classmethod
    def around(
        cls, hot_keys: HotKeys, df: DataFrame, order_by: Sequence[str]
    ) -> "SplitOrder":
        """Choose block boundaries as in ``fit``, using precomputed hot keys."""
        block_col = (
            next(_block_names) if hot_keys else "_".join(["_block", *hot_keys.keys])
        )
        return cls(
            hot_keys,
            hot_keys.keys,
            tuple(order_by),
            block_col,
            _compute_block_id(df, hot_keys, order_by),
        )

    def subdivided(self, *keys: str) -> "SplitOrder":
        """Return a copy with the same blocks and additional partition keys."""
        return replace(self, keys=(*self.keys, *keys))

    def reversed(self) -> "SplitOrder":
        """Return a copy with the same blocks and the opposite sort direction."""
        return replace(self, ascending=not self.ascending)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block id if missing. Within a group, ids increase with the order columns."""
        if self.block in df.columns:
            return df
        return df.withColumn(self.block, self.block_of_row)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition and sort by block so that a task can scan each block sequentially."""
        partitioned = self.in_blocks(df).repartition(self.block, *self.keys)
        return partitioned.sortWithinPartitions(
            self.block, *self.keys, *self._sorted(*self.order)
        )

    def opens_block(self) -> Column:
        """Return a predicate that is true for the first row of each block."""
        return F.row_number().over(self._within_block()) == 1

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if there are hot keys, as each step then reads it twice."""
        return materialize(df) if self.hot else df

    def number(self, df: DataFrame, name: str, size: str | None = None) -> DataFrame:
        """Add a 1-based row number per group as ``name``, and optionally the group ``size``."""
        return self.running(
            df, sums={name: F.lit(1)}, totals={size: F.lit(1)} if size else {}
        )

    def last(self, df: DataFrame, limit: int) -> DataFrame:
        """Keep each group's last ``limit`` rows, numbered from 1 in ``position``."""
        numbered = self.number(df, "position", size="_size")
        shifted = F.expr(f"position - greatest(_size - {limit}, 0)")
        return (
            numbered.withColumn("position", shifted)
            .filter("position > 0")
            .drop("_size")
        )

    def running(
        self,
        df: DataFrame,
        sums: Columns | None = None,
        maxima: Columns | None = None,
        totals: Columns | None = None,
        inclusive: bool = True,
    ) -> DataFrame:
        """Add running ``sums`` and ``maxima``, and ``totals`` summed over the whole group.

        Nulls are ignored. Running values include the current row unless ``inclusive`` is false.
        """
        frame = _CUMULATIVE_FRAME if inclusive else _PRECEDING_FRAME
        aggregates = [
            _Aggregate(name, value, *spec)
            for columns, spec in [
                (sums, (F.sum, frame, _PRECEDING_FRAME, _null_safe_add)),
                (maxima, (F.max, frame, _PRECEDING_FRAME, F.greatest)),
                (totals, (F.sum, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, F.coalesce)),
            ]
            for name, value in (columns or {}).items()
        ]
        df = self.in_blocks(df)
        block_window = self._within_block()
        local = {
            agg.name: agg.function(agg.value).over(
                block_window.rowsBetween(*agg.rows_frame)
            )
            for agg in aggregates
        }
        if not self.hot:
            return df.withColumns(local)
        partitioned = self.hot.spread(df, self.block, *self.keys)
        joined = self.join_blocks(
            partitioned.withColumns(local), self._carries(df, aggregates)
        )
        combined = {
            agg.name: agg.combine(F.col("_carry")[agg.name], F.col(agg.name))
            for agg in aggregates
        }
        return joined.withColumns(combined).drop("_carry")

    def nearby(
        self,
        df: DataFrame,
        *steps: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

        Each step builds columns from the ordered window, and may use those of earlier steps.
        """
        base_df = self.in_blocks(df)
        df = base_df.withColumn("_borrowed", F.lit(False))
        for order, overlap in [(self, before), (self.reversed(), after)]:
            if self.hot and overlap:
                overlap_df = order._lead_in(base_df, overlap).withColumn(
                    "_borrowed", F.lit(True)
                )
                df = df.unionByName(overlap_df)
        df = self.hot.spread(df, self.block, *self.keys)
        block_window = self._within_block()
        for step in steps:
            df = df.withColumns(dict(step(block_window)))
        return df.filter("NOT _borrowed").drop("_borrowed")

    def previous(self, df: DataFrame, **columns: Column | str) -> DataFrame:
        """Add lag columns from the previous row, which are null for each group's first row."""
        return self.nearby(
            df,
            lambda window: {
                name: F.lag(value).over(window) for name, value in columns.items()
            },
            before=1,
        )

    def following(self, df: DataFrame, **columns: Column | str) -> DataFrame:
        """Add lead columns from the next row, which are null for each group's last row."""
        return self.nearby(
            df,
            lambda window: {
                name: F.lead(value).over(window) for name, value in columns.items()
            },
            after=1,
        )

    def join_blocks(self, df: DataFrame, per_block: DataFrame) -> DataFrame:
        """Left-join one row per hot block. ``HotKeys`` bounds the size of the broadcast."""
        join_key = F.struct(*self.keys, self.block)
        per_block = per_block.withColumn("_address", join_key).drop(
            *self.keys, self.block
        )
        df = df.withColumn("_address", join_key)
        return df.join(F.broadcast(per_block), "_address", "left").drop("_address")

    def _sorted(self, *columns: str) -> list[Column]:
        return [
            F.asc(column) if self.ascending else F.desc(column) for column in columns
        ]

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(self.block, *self.keys).orderBy(
            *self._sorted(*self.order)
        )

    def _carries(self, df: DataFrame, aggregates: Sequence["_Aggregate"]) -> DataFrame:
        """Compute the cross-block aggregates carried into each block of a hot group."""
        block_aggs = (
            df.filter(self.hot.matches)
            .groupBy(self.block, *self.keys)
            .agg(*[agg.function(agg.value).alias(agg.name) for agg in aggregates])
        )
        group_window = Window.partitionBy(*self.keys).orderBy(*self._sorted(self.block))
        carry = [
            agg.function(agg.name)
            .over(group_window.rowsBetween(*agg.blocks_frame))
            .alias(agg.name)
            for agg in aggregates
        ]
        return block_aggs.select(
            *self.keys, self.block, F.struct(*carry).alias("_carry")
        )

    def _lead_in(self, df: DataFrame, overlap: int) -> DataFrame:
        """Return copies of the ``overlap`` rows before each block, tagged with that block's id."""
        reverse_rank = F.row_number().over(self.reversed()._within_block())
        tail_rows = df.filter(self.hot.matches).withColumn("_from_end", reverse_rank)
        tail_rows = tail_rows.filter(f"_from_end <= {overlap}").drop("_from_end")
        # If blocks are shorter than the overlap, a row must be copied to several of them.
        group_window = Window.partitionBy(*self.keys).orderBy(
            *self._sorted(*self.order)
        )
        last_block = F.coalesce(
            F.lead(self.block, overlap).over(group_window),
            F.last(self.block).over(group_window.rowsBetween(*_UNBOUNDED_FRAME)),
        )
        next_block = F.col(self.block) + (1 if self.ascending else -1)
        return (
            tail_rows.withColumn("_farthest", last_block)
            .filter(f"_farthest != {self.block}")
            .withColumn(self.block, F.explode(F.sequence(next_block, "_farthest")))
            .drop("_farthest")
        )


@dataclass(frozen=True, eq=False)
class _Aggregate:
    """A window aggregate with within-block and cross-block frames, and a function to merge them."""

    name: str
    value: Column | str
    function: Callable[[Column | str], Column]
    rows_frame: tuple[int, int]
    blocks_frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(carried: Column, local: Column) -> Column:
    return F.coalesce(carried + local, carried, local)


def _compute_block_id(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> Column:
    """Return the block id: for hot keys, the number of boundaries at or before the row.

    Other rows use their key hash, which sorts faster than node names with a long common prefix.
    """
    if hot_keys.keys and not hot_keys:
        return key_hash(hot_keys.keys)
    sort_key = F.struct(key_hash(hot_keys.keys).alias("_key"), *order_by)
    sort_keys_df = df.filter(hot_keys.matches).select(sort_key.alias("place"))
    bounds = _sample_block_boundaries(sort_keys_df, hot_keys) if hot_keys else []
    # A single JSON literal embeds any number of boundaries, of any type, in the plan.
    bounds_type = ArrayType(sort_keys_df.schema["place"].dataType)
    bounds_col = F.sort_array(
        F.from_json(F.lit(f"[{','.join(bounds)}]"), bounds_type, _JSON_OPTIONS)
    )
    strides = [2**power for power in reversed(range(len(bounds).bit_length() + 1))]

    def binary_search_step(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_col, idx + stride - 1) <= sort_key, idx + stride
        ).otherwise(idx)

    block_id = F.aggregate(F.lit(strides), F.lit(0), binary_search_step).cast("bigint")
    return (
        F.when(hot_keys.matches, block_id).otherwise(key_hash(hot_keys.keys))
        if hot_keys.keys
        else block_id
    )


def _sample_block_boundaries(sort_keys_df: DataFrame, hot_keys: HotKeys) -> list[str]:
    """Return evenly spaced sort keys as JSON, from a sample bounded by the block count.

    Sampling affects only how balanced the blocks are. Every row is still assigned to a block.
    """
    samples_per_block = min(_SAMPLES_PER_BLOCK, hot_keys.block_rows)
    sample = (
        sort_keys_df.sample(samples_per_block / hot_keys.block_rows, seed=0)
        .distinct()
        .orderBy("place")
        .limit(2 * samples_per_block * hot_keys.max_blocks)
        .select(F.to_json("place", _JSON_OPTIONS))
    )
    return [
        boundary
        for (boundary,) in sample.collect()[samples_per_block::samples_per_block]
    ]
