"""Readers for a data directory's input tables, stored as ``<name>.parquet`` (file or directory).

The output directory of the monitoring job or a backfill is also a valid data directory, so every
report can run on the output of these jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources import landing, schemas
from fleetgauge.sources.tables import Table

TABLES = {
    "telemetry": schemas.TELEMETRY,
    "raw_logs": schemas.RAW_LOGS,
    "perf_history": schemas.EXPORTED_HISTORY,
    "node_inventory": schemas.INVENTORY,
    "history_requests": schemas.HISTORY_REQUESTS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read telemetry: one row per loaded metric file. Rows sharing a ``file_id`` are duplicates."""
    if files_table := Table.published_at(spark, f"{data_dir}/files"):
        return landing.to_telemetry(files_table.read().filter("reason IS NULL"))
    return _read(spark, data_dir, "telemetry")


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw logs: one row per landed file, with its text content."""
    return _read(spark, data_dir, "raw_logs")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history: one row per node, GPU model and batch. The highest ``id`` is the latest."""
    if history_table := Table.published_at(spark, f"{data_dir}/history"):
        return history_table.read().select(*schemas.HISTORY)
    return _read(spark, data_dir, "perf_history")


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory: one row per registered node."""
    return _read(spark, data_dir, "node_inventory")


def history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log: one row per request for a node's history."""
    return _read(spark, data_dir, "history_requests")


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream, in the order the files were written."""
    # Open the table first to fail fast if it is missing; a glob would treat it as empty.
    reader = landing.stream_reader(spark).schema(
        _read(spark, data_dir, table_name).schema
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(
        get_table_path(data_dir, f"{{{table_name}}}"), recursiveFileLookup=True
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TABLES[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )
