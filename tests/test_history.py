"""One history for all writers and readers: nothing is lost, doubled or read needlessly."""

import json
import re
from collections import Counter

import pytest

from fleetgauge.jobs.archive import Archive
from fleetgauge.jobs.history import HistoryTable
from fleetgauge.jobs.intake import IngestTables
from fleetgauge.queries import dashboard, summary, upkeep
from fleetgauge.sources import catalog, schemas
from fleetgauge.sources.tables import Table
from tests.landed import accepted
from tests.support import (
    assert_same_rows,
    at,
    make_micro_batch,
    make_df,
    history,
    read_rows,
    make_reading,
    collect_rows,
    fetch_sql_rows,
    telemetry,
    format_timestamp,
    values,
    write_tables,
)

VALUE_COLUMNS = [*schemas.NODE_AND_MODEL, *schemas.MEASURES]


class Crash(Exception):
    """Stands for the loss of the whole application."""


@pytest.fixture
def crashing(monkeypatch):
    """Run a step such that it fails just before it publishes to the named table."""

    def run(name, step):
        publish = Table._publish

        def crash_or_publish(table, *arguments):
            if table.path.endswith(f"/{name}"):
                raise Crash
            publish(table, *arguments)

        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(Table, "_publish", crash_or_publish)
            step()

    return run


def upload(second, node="a", **fields):
    body = json.dumps({"instance_id": node, "vram_usage_percent": second} | fields)
    return {
        "file_path": f"site/log_{node}_{second}.json",
        "arrived_at": at(second),
        "body": body,
    }


def make_raw_logs_df(spark, *files):
    return make_df(spark, schemas.RAW_LOGS, files)


def sort_in_id_order(rows, batch, origin):
    def place(row):
        return (
            row[batch],
            row["instance_id"],
            row["gpu_model"] is not None,
            row["gpu_model"],
        )

    return [row | {"origin": origin} for row in sorted(rows, key=place)]


def has_evictions(row):
    """All that the health score needs of the evictions, whose sums can exceed an int."""
    return int((row["kv_evictions_in_batch"] or 0) > 0)


def test_an_interrupted_release_corrects_each_row_once(spark, tmp_path, crashing):
    files = [
        upload(1),
        upload(3, instance_id=None),
        upload(4, "b", instance_id=None),
        upload(5, instance_id=None, vram_usage_percent=None),
        upload(6, "x" * 51, instance_id=None),
        upload(900),
    ]
    IngestTables(spark, tmp_path).merge_files(make_raw_logs_df(spark, *files))
    HistoryTable(spark, tmp_path).compact()
    first_id, last_id = values(HistoryTable(spark, tmp_path).read(), "id")
    crashing("quarantine", IngestTables(spark, tmp_path).release)
    for _ in range(2):
        intake = IngestTables(spark, tmp_path)
        intake.release()
    *known, added = values(intake.history.read(), "id", "instance_id", "avg_vram_usage")
    assert known == [(first_id, "a", 2.0), (last_id, "a", 900.0)] and added[1:] == (
        "b",
        4.0,
    )
    assert values(intake.quarantine.read(), "arrived_at") == [at(5), at(6)]
    assert values(intake.released.read(), "arrived_at") == [at(3), at(4)]


def test_a_batch_that_is_split_over_two_loads_keeps_both_parts(spark, tmp_path):
    first = make_reading(1, 0, vram_usage_percent=10.0)
    second = make_reading(2, 1, vram_usage_percent=99.0)
    for load in ([first], [first, second], [second]):
        IngestTables(spark, tmp_path).append_telemetry(telemetry(spark, load))
    assert values(catalog.history(spark, tmp_path), "peak_vram_usage") == [10.0, 99.0]


def test_files_of_a_failed_writer_are_left_for_the_next(spark, tmp_path, crashing):
    IngestTables(spark, tmp_path).append_trigger(make_raw_logs_df(spark, upload(0)), 0)
    crashing(
        "history",
        lambda: IngestTables(spark, tmp_path).catch_up(
            make_raw_logs_df(spark, upload(10))
        ),
    )
    IngestTables(spark, tmp_path).catch_up(make_raw_logs_df(spark, upload(20)))
    IngestTables(spark, tmp_path).merge_files(
        make_raw_logs_df(spark, *map(upload, (0, 10, 20)))
    )
    rows = values(
        HistoryTable(spark, tmp_path).table.read(), "batch_start", "origin", "readings"
    )
    assert rows == [
        (at(0), "trigger", 1),
        (at(10), "stream", 1),
        (at(20), "backlog", 1),
    ]


def test_ids_follow_the_names_wherever_a_batch_is_cut(spark, tmp_path):
    for number, node in enumerate("cab"):
        rows = telemetry(spark, [make_reading(number, number, node)])
        HistoryTable(spark, tmp_path).merge(rows, make_micro_batch(number))
    in_order = values(catalog.history(spark, tmp_path), "id", "instance_id")
    assert [node for _, node in in_order] == ["a", "b", "c"]


def test_reads_of_the_newest_rows_leave_old_days_unopened(spark, tmp_path):
    rows = [
        {"last_update_time": format_timestamp(86400 * (number // 150))}
        for number in range(900)
    ]
    table = HistoryTable(spark, tmp_path)
    table.start_from(history(spark, [{"instance_id": "retired"}, *rows]))
    table.merge(
        telemetry(spark, [make_reading(1, 86400 * 6, "b")]), make_micro_batch(0)
    )
    assert dashboard.node_detail_trend(spark, str(tmp_path), "retired").count() == 1
    for file in tmp_path.glob("history/*/period=2026-03-0[89]/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    feed = dashboard.latest_metrics_feed(spark, str(tmp_path))
    assert values(feed, "position", "instance_id") == [(1, "b"), (2, "a")]
    assert values(dashboard.node_history_full(spark, str(tmp_path), "a", 2), "id") == [
        900,
        901,
    ]


def test_an_interrupted_expiry_loses_and_doubles_no_row(
    spark, awkward_dir, tmp_path, crashing
):
    def archive():
        return Archive(HistoryTable(spark, tmp_path), tmp_path)

    HistoryTable(spark, tmp_path).start_from(catalog.history(spark, awkward_dir))
    archive().expire(format_timestamp(3600))
    crashing("history", lambda: archive().expire(format_timestamp(9 * 86400)))
    for _ in range(2):
        archive().expire(format_timestamp(2 * 86400))
    kept = catalog.history(spark, tmp_path)
    moved = archive().read().select(*schemas.HISTORY)
    assert_same_rows(
        collect_rows(kept.union(moved)), read_rows(awkward_dir, "perf_history")
    )
    days = Counter(time[:10] for time in values(moved, "last_update_time"))
    assert sorted(days) == ["2026-03-08", "2026-03-09"]

    for file in tmp_path.glob("archive/*/*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    for query in (summary.node_summary_refresh, dashboard.recent_rows_per_node):
        expected = fetch_sql_rows(query.__name__, awkward_dir)
        assert_same_rows(collect_rows(query(spark, str(tmp_path))), expected)


def test_repair_on_cases_worked_out_by_hand(spark, tmp_path):
    rows = [
        make_reading(
            1,
            0,
            "slow",
            delay=3600,
            vram_usage_percent=127.5,
            ttft_ms=-1.0,
            tpot_ms=0.0,
        ),
        make_reading(2, 10, "slow", delay=3601, gpu_model="own"),
        make_reading(3, 20, "slow", delay=3600 + 86401),
        make_reading(4, 0, "right", delay=30, gpu_model=""),
        make_reading(5, 0, "right", delay=31, gpu_model=""),
        make_reading(6, 0, ""),
    ]
    listed = [{"id": "slow", "gpu": "listed"}, {"id": "right", "gpu": ""}]
    data_dir = write_tables(tmp_path / "data", telemetry=rows, node_inventory=listed)
    repaired = upkeep.telemetry_repair(spark, data_dir, str(tmp_path))
    columns = [
        "reading_at",
        "time_source",
        "gpu_model",
        "model_filled",
        "values_removed",
    ]
    assert values(repaired, "file_id", *columns) == [
        (1, at(3601), "shifted", "listed", True, 2),
        (2, at(3611), "shifted", "own", False, 0),
        (3, at(3621), "shifted", "listed", True, 0),
        (4, at(0), "clock", None, False, 0),
    ]
    assert values(
        Table.published_at(spark, f"{tmp_path}/nameless_rows").read(), "file_id"
    ) == [6]
