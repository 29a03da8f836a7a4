"""Tests for raw log parsing and downstream jobs, using Python's JSON parser as the reference."""

import math
from collections import Counter, defaultdict

import pytest
from fleetgauge.operators import uploads
from fleetgauge.queries import quality
from fleetgauge.sources import schemas
from tests.landed import accepted, parse_single_object
from tests.support import (
    at,
    make_df,
    read_rows,
    values,
    write_tables,
)


@pytest.fixture
def files(data_dir):
    return read_rows(data_dir, "raw_logs")


@pytest.fixture
def loaded_dir(data_dir, files, tmp_path):
    """Write a dataset with the original history and telemetry parsed from the accepted files."""
    history_rows = read_rows(data_dir, "perf_history")
    return write_tables(
        tmp_path / "loaded", telemetry=accepted(files), perf_history=history_rows
    )


def test_schema_drift_reports_every_field_and_type(spark, data_dir, files):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    arrivals = defaultdict(list)
    for file in files:
        for field, value in (parse_single_object(file["body"]) or {}).items():
            arrivals[field, json_types.get(type(value), "number")].append(
                file["arrived_at"]
            )

    def get_status(field, json_type):
        expected_type = "string" if field in schemas.TEXT_FIELDS else "number"
        if field not in schemas.READING:
            return "unknown"
        return "ok" if json_type in ("null", expected_type) else "mismatch"

    expected = [
        (*key, get_status(*key), len(times), min(times), max(times))
        for key, times in arrivals.items()
    ]
    result = quality.raw_log_schema_drift(spark, data_dir)
    assert values(result, *result.columns) == sorted(expected)


def test_site_and_node_are_parsed_from_last_path_segments(spark):
    paths = [
        "file:/in/log_x_1.json/east/log_a_b_17.json#2",
        "log__17.json",
        "west/notes.txt",
    ]
    raw_logs_df = make_df(
        spark, schemas.RAW_LOGS, [{"file_path": path, "body": ""} for path in paths]
    )
    sources = values(uploads.summarize_bad_file_sources(raw_logs_df), "site", "node")
    assert sources == [(None, None), ("", ""), ("east", "a_b")]


@pytest.mark.parametrize("limit", [4, 21])
def test_backlog_matches_sequential_trigger_simulation(spark, data_dir, files, limit):
    arrival_counts = Counter(
        math.ceil((file["arrived_at"] - at(0)) / (at(5) - at(0))) for file in files
    )
    expected, backlog = [], 0
    for trigger in range(min(arrival_counts), max(arrival_counts) + 1):
        backlog = max(0, backlog + arrival_counts[trigger] - limit)
        if arrival_counts[trigger]:
            delay = 5 * math.ceil(backlog / limit)
            expected.append((at(5 * trigger), arrival_counts[trigger], backlog, delay))
    result = quality.ingest_backlog(spark, data_dir, limit)
    assert values(result, *result.columns) == expected
