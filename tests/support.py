"""Helpers for building small test tables and comparing results."""

import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.queries import load_reference_sql
from fleetgauge.sources import catalog, schemas
from fleetgauge.sources.tables import Delivery

START = datetime(2026, 3, 8, 1, 58)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(seconds):
    return START + timedelta(seconds=seconds)


def format_timestamp(seconds):
    return at(seconds).isoformat()


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def history_rows(rows):
    """Build history rows, defaulting to sequential IDs and node "a"."""
    return [{"id": id_, "instance_id": "a", **row} for id_, row in enumerate(rows, 1)]


def history(spark, rows):
    return make_df(spark, schemas.EXPORTED_HISTORY, history_rows(rows))


def make_reading(file_id, second, node="a", delay=0, **fields):
    """Build a telemetry row with event time ``second`` that arrives ``delay`` seconds later."""
    return {
        "file_id": file_id,
        "arrived_at": at(second + delay),
        "timestamp": format_timestamp(second),
        "instance_id": node,
        **fields,
    }


def telemetry(spark, rows):
    return make_df(spark, schemas.TELEMETRY, rows)


def make_micro_batch(batch_id):
    """Return a ``Delivery`` identifying the given micro-batch of a test stream."""
    return Delivery("stream", batch_id)


def write_landing_file(landing_dir, second, body):
    """Write a landing file and set its modification time to simulate arrival at ``second``."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file = landing_dir / f"log_{second}.json"
    file.write_text(body)
    os.utime(file, (1_800_000_000 + second,) * 2)


def write_tables(data_dir, **tables):
    """Write all catalog tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in catalog.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            catalog.get_table_path(data_dir, name),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(catalog.get_table_path(data_dir, table_name)).to_pylist()


def read_deduplicated_telemetry(data_dir):
    """Read telemetry rows, deduplicating by ``file_id`` because files can be loaded twice."""
    return list(
        {row["file_id"]: row for row in read_rows(data_dir, "telemetry")}.values()
    )


def group_series_by_node(rows, column):
    """Return (id, value) pairs per node in ID order, skipping unnamed nodes and null values."""
    series_by_node = {}
    for row in sorted(rows, key=lambda row: row["id"]):
        if row["instance_id"] and row[column] is not None:
            series_by_node.setdefault(row["instance_id"], []).append(
                (row["id"], row[column])
            )
    return series_by_node


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    tuples = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def assert_same_rows(actual, expected):
    """Assert that two lists of row dicts match in any order, with a 1e-9 tolerance for floats."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched = [
            name
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert not mismatched, f"{mismatched} differ: {actual_row} != {expected_row}"


def fetch_sql_rows(query_name, data_dir):
    """Run a query's reference SQL in DuckDB and return the rows."""
    return _run_sql(query_name, data_dir)[1]


def assert_matches_sql(df, query_name, data_dir):
    """Assert that the DataFrame's columns, types and rows match the reference SQL result."""
    expected_dtypes, expected_rows = _run_sql(query_name, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), expected_rows)


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run_sql(query_name, data_dir):
    with duckdb.connect() as conn:
        for table in catalog.TABLES:
            conn.read_parquet(catalog.get_table_path(data_dir, table)).create_view(
                table
            )
        result = conn.sql(load_reference_sql(query_name))
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        columns = result.columns
        return list(zip(columns, types)), [
            dict(zip(columns, row)) for row in result.fetchall()
        ]


def _sort_key(row):
    return [(value is not None, value if value is not None else 0) for value in row]


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
