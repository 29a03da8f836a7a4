"""Per-group row selection and order statistics, with map-side reduction before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import key_hash


def get_first_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in ``order_by`` order."""
    return _pick_row_per_group(df, keys, order_by, F.min_by)


def get_last_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group in ``order_by`` order."""
    return _pick_row_per_group(df, keys, order_by, F.max_by)


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's last ``limit`` rows in ``order_by`` order, with a 1-based ``position``.

    Up to its configured threshold, Spark applies the limit in every map task, so a hot group
    is never shuffled in full. Larger limits fall back to ranking block by block.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        last_rows = SplitOrder.fit(df, keys, order_by).last(df, limit)
        return last_rows.select("position", *df.columns)
    desc_window = Window.partitionBy(key_hash(keys), *keys).orderBy(
        *map(F.desc, order_by)
    )
    last_rows = df.withColumn("_from_end", F.row_number().over(desc_window))
    last_rows = last_rows.filter(f"_from_end <= {limit}")
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.count("*").over(full_window) - F.col("_from_end") + 1
    return last_rows.select(position.alias("position"), *df.columns)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in ``order_by`` order as the first column."""
    return (
        SplitOrder.fit(df, [], order_by).number(df, name).selectExpr(name, *df.columns)
    )


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return ``value_count`` and the exact value at each rank of a non-null column, per group.

    Ranks are 1-based SQL expressions over ``value_count``. Duplicate values are counted
    map-side first, so only the distinct values of each group are sorted.
    """
    counts = materialize(df.groupBy(*keys, value_col).count())
    order = SplitOrder.fit(counts, keys, [value_col])
    cumulative = order.running(
        counts, sums={"reached": "count"}, totals={"value_count": "count"}
    )
    rank_aggs = [
        F.expr(f"min({value_col}) FILTER (WHERE reached >= {rank})").alias(name)
        for name, rank in ranks.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *rank_aggs
    )


def percentile_rank_sql(percent: int) -> str:
    """Return SQL for a percentile's nearest rank, rounded up, for ``get_values_at_ranks``."""
    return f"(value_count * {percent} + 99) div 100"


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_count`` and the exact ``median`` per group, interpolated for even counts."""
    middle_ranks = {
        "lower": "(value_count + 1) div 2",
        "upper": "value_count div 2 + 1",
    }
    return get_values_at_ranks(df, keys, value_col, middle_ranks).selectExpr(
        *keys, "value_count", "(lower + upper) / 2 AS median"
    )


def _pick_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.expr(
        f"struct({', '.join(name for name in df.columns if name not in keys)})"
    )
    return (
        df.groupBy(key_hash(keys), *keys)
        .agg(agg_func(non_key_struct, F.struct(*order_by)).alias("_picked"))
        .selectExpr(
            *[name if name in keys else f"_picked.{name}" for name in df.columns]
        )
    )
