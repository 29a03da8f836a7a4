"""Staging tables for multi-pass operators, and helpers for joining against them."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.scratch import new_scratch_path
from fleetgauge.plans.skew import (
    DEFAULT_MAX_BROADCAST_BYTES,
    MAX_BROADCAST_BYTES_SETTING,
)
from fleetgauge.sources.files import Location

Store = Callable[..., DataFrame]

_WRITE_SETTINGS = {
    # Shuffle files are not needed once a table is staged, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Readers buffer an entire row group, which by default contains at least 100 rows.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_HASH_ENTRY_BYTES = 32


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    Staged tables survive executor loss and allow column pruning in later steps.
    They are deleted on exit, so the result must be materialized inside the ``with`` block.
    Set ``wide_rows`` for tables with megabyte-sized rows; other options are passed to the writer.
    """
    staging_dir = Location.of(spark, new_scratch_path(spark, "staging")).create_folder()
    table_ids = itertools.count()

    def store(
        df: DataFrame, wide_rows: bool = False, **options: int | str
    ) -> DataFrame:
        path = f"{staging_dir.path}/{next(table_ids)}"
        with _override_write_settings(spark):
            df.write.options(
                **(_WIDE_ROW_OPTIONS if wide_rows else {}), **options
            ).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        staging_dir.discard()


def collected(df: DataFrame) -> pa.Table:
    """Collect a bounded result as an Arrow table and clean up its shuffle files immediately."""
    with _override_write_settings(df.sparkSession):
        # A DataFrame captures these settings when it is created, so create a new one.
        return df.select("*").toArrow()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Estimate a staged table's size before a join, and broadcast it if it is within the limit.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed keys.
    """
    conf = lookup_df.sparkSession.conf
    max_bytes = int(
        conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_ENTRY_BYTES
    (total_bytes,) = lookup_df.agg(F.sum(row_bytes)).first()
    return (
        F.broadcast(lookup_df)
        if (total_bytes or 0) <= max_bytes
        else lookup_df.hint("merge")
    )


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the ``key`` column of ``excluded_df``, preserving all columns."""
    excluded_df = broadcast_if_small(excluded_df.select("key"))
    return df.join(excluded_df, key == excluded_df["key"], "left_anti")


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    for name, value in _WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
