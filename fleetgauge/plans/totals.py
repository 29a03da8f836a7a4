"""Aggregates whose partial results can be stored and merged later."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions import exact

# Maps each output column to its SQL aggregate, or to per-field aggregates if it is a struct.
_Aggregates = Mapping[str, str | Mapping[str, str]]


@dataclass(frozen=True)
class Totals:
    """A set of mergeable aggregates, each mapping an output column to an input SQL expression.

    Merging partial totals gives the same result however the rows are partitioned. This lets
    streaming and incremental jobs match a single batch run exactly, and lets every map task
    pre-aggregate a hot key to one row.
    """

    counts: Mapping[str, str] = field(default_factory=dict)
    sums: Mapping[str, str] = field(default_factory=dict)
    decimals: Mapping[str, str] = field(default_factory=dict)
    lowest: Mapping[str, str] = field(default_factory=dict)
    highest: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The output column names."""
        return list(self._of_rows())

    def of(self, df: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
        """Aggregate raw rows into one row of totals per key, including any ``extra_aggs``."""
        return self._grouped(df, keys, _to_agg_columns(self._of_rows()), extra_aggs)

    def merge(
        self, partials: DataFrame, *keys: Column | str, **extra_aggs: Column
    ) -> DataFrame:
        """Merge partial totals into one row per key, including any ``extra_aggs``."""
        return self._grouped(partials, keys, self.merged(), extra_aggs)

    def merged(self) -> list[Column]:
        """Return aggregate expressions that merge partial totals, for use in any grouping."""
        return _to_agg_columns(self._of_partials())

    def over(self, window: WindowSpec) -> dict[str, Column]:
        """Return expressions that aggregate raw rows over a window."""
        return _to_window_columns(self._of_rows(), window)

    def merged_over(self, window: WindowSpec) -> dict[str, Column]:
        """Return expressions that merge partial totals over a window."""
        return _to_window_columns(self._of_partials(), window)

    def _of_rows(self) -> _Aggregates:
        return {
            **{name: f"count_if({sql})" for name, sql in self.counts.items()},
            **{name: f"sum({sql})" for name, sql in self.sums.items()},
            **{name: exact.total(sql) for name, sql in self.decimals.items()},
            **{name: f"min({sql})" for name, sql in self.lowest.items()},
            **{name: f"max({sql})" for name, sql in self.highest.items()},
        }

    def _of_partials(self) -> _Aggregates:
        return {
            **{name: f"sum({name})" for name in [*self.counts, *self.sums]},
            **{name: exact.merged(name) for name in self.decimals},
            **{name: f"min({name})" for name in self.lowest},
            **{name: f"max({name})" for name in self.highest},
        }

    def _grouped(
        self,
        df: DataFrame,
        keys: Sequence[Column | str],
        totals: Sequence[Column],
        extra_aggs: Mapping[str, Column],
    ) -> DataFrame:
        aggregates = [
            *totals,
            *[column.alias(name) for name, column in extra_aggs.items()],
        ]
        if not (self.lowest or self.highest):
            return df.groupBy(*keys).agg(*aggregates)
        # String min/max forces a sort-based aggregation. Hashes sort much faster than node
        # names, which share a long prefix.
        return (
            df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
            .agg(*aggregates)
            .drop("_hash")
        )


def _to_agg_columns(aggregates: _Aggregates) -> list[Column]:
    return [
        F.expr(f"{sql if isinstance(sql, str) else exact.as_struct(sql)} AS {name}")
        for name, sql in aggregates.items()
    ]


def _to_window_columns(
    aggregates: _Aggregates, window: WindowSpec
) -> dict[str, Column]:
    def apply_window(sql: str | Mapping[str, str]) -> Column:
        if isinstance(sql, str):
            return F.expr(sql).over(window)
        return F.struct(
            *[apply_window(field_sql).alias(name) for name, field_sql in sql.items()]
        )

    return {name: apply_window(sql) for name, sql in aggregates.items()}
