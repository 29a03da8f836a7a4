"""Tests that streaming results are unaffected by micro-batch boundaries and crashes."""

import itertools
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fleetgauge.sources import catalog, landing, schemas
from fleetgauge.sources.replay import Replay
from fleetgauge.sources.tables import Table
from fleetgauge.streaming.dedupe import DedupeReadings
from fleetgauge.streaming.event_time import EventWindows, NodeSessions
from fleetgauge.streaming.ingest import Monitor
from fleetgauge.streaming.load import LoadAgainstPlan, SlidingLoad
from fleetgauge.streaming.nodes import AlertTransitions, FirstSeenNodes, SilenceAlerts
from fleetgauge.streaming.triggers import TriggerBatches
from tests.support import (
    assert_matches_sql,
    at,
    make_micro_batch,
    make_df,
    history,
    write_landing_file,
    make_reading,
    telemetry,
    values,
    write_tables,
)

SIDE_INPUTS = {FirstSeenNodes: [catalog.history], LoadAgainstPlan: [catalog.inventory]}
SECONDS_PER_DAY = 86_400


class Crash(Exception):
    """Raised to simulate an application crash."""


def test_replay_emits_each_row_once_in_arrival_order(spark, awkward_dir, tmp_path):
    with Replay(spark, awkward_dir, "telemetry", tmp_path, slices=4) as replay:
        slices = [
            values(spark.read.parquet(path), "arrived_at") for path in replay.release()
        ]
    assert len(slices) == 4
    assert sum(slices, []) == values(
        catalog.telemetry(spark, awkward_dir), "arrived_at"
    )
    assert all(earlier[-1] < later[0] for earlier, later in zip(slices, slices[1:]))


def test_replay_rejects_source_table_modified_after_slicing(spark, tmp_path):
    def create_replay(rows):
        data_dir = write_tables(tmp_path / "data", telemetry=rows)
        return Replay(spark, data_dir, "telemetry", tmp_path / "replay", slices=2)

    create_replay([make_reading(1, 0)])
    with pytest.raises(ValueError, match="has changed"):
        create_replay([make_reading(1, 0), make_reading(2, 9)])


def test_inactivity_alert_is_emitted_before_node_resumes(spark, tmp_path):
    job = SilenceAlerts(spark, tmp_path)

    def process_reading(second, node):
        job.write(
            telemetry(spark, [make_reading(second, second, node)]),
            make_micro_batch(second),
        )
        return values(job.result(), "instance_id", "alert_at", "resumed_at")

    assert process_reading(0, "a") == process_reading(60, None) == []
    assert (
        process_reading(61, None) == process_reading(70, None) == [("a", at(60), None)]
    )
    assert process_reading(90, "a") == [("a", at(60), at(90))]


def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = NodeSessions(spark, tmp_path)
    job.write(
        telemetry(spark, [make_reading(1, 100), make_reading(2, 160)]),
        make_micro_batch(0),
    )
    assert len(job.sessions.partitions()) == job.result().count() == 2
    job.write(telemetry(spark, [make_reading(3, 130, delay=45)]), make_micro_batch(1))
    assert values(job.result(), "started_at", "ended_at", "readings") == [
        (at(100), at(160), 3)
    ]


def test_late_early_and_invalid_rows_are_quarantined(spark, tmp_path):
    rows = [
        make_reading(1, 0, delay=60),
        make_reading(2, 0, delay=61),
        make_reading(3, 8 * 3600, delay=-8 * 3600),
        make_reading(4, 0, node=""),
        make_reading(5, 0) | {"timestamp": "n/a"},
    ]
    job = EventWindows(spark, tmp_path)
    job.write(telemetry(spark, rows), make_micro_batch(0))
    expected_reasons = [
        (2, "late"),
        (3, "early"),
        (4, "no_instance"),
        (5, "invalid_time"),
    ]
    assert values(job.set_aside.read(), "file_id", "reason") == expected_reasons
    assert values(job.result(), "window_start", "readings") == [(at(0), 1)]


def make_json_record(vram_usage):
    return json.dumps({"instance_id": "a", "vram_usage_percent": vram_usage}, indent=1)


def test_monitor_incrementally_ingests_json_files(spark, tmp_path):
    def run_monitor():
        job = Monitor(spark, tmp_path / "output")
        job.history.start_from(history(spark, [{"id": 500, "peak_vram_usage": 10.0}]))
        job.run(
            landing.stream_files(spark, str(tmp_path / "landing"), files_per_trigger=2)
        )
        return job

    # The truncated JSON file is synthetic test data.
    for second, body in enumerate(
        [make_json_record(80), '{"instance_id": "a', make_json_record(95)]
    ):
        write_landing_file(tmp_path / "landing" / "site", second, body)
    run_monitor()
    write_landing_file(tmp_path / "landing" / "site", 4, make_json_record(5))
    write_landing_file(tmp_path / "landing" / "other", 5, make_json_record(20))
    job = run_monitor()

    rows = values(job.history.read(), "id", "readings", "avg_vram_usage")
    assert [row[1:] for row in rows] == [(None, None), (3, 60.0), (1, 20.0)]
    assert values(job.quarantine.read(), "reason") == ["malformed"]
    assert values(job.result(), "record_count", "health_score") == [(3, 20.0)]
    assert run_monitor().summary.table.version == job.summary.table.version == 2


def test_summary_refreshes_every_nth_non_empty_batch_across_restarts(spark, tmp_path):
    published_counts = []
    for batch_id, body in enumerate(
        [
            make_json_record(1),
            "",
            make_json_record(2),
            make_json_record(3),
            make_json_record(4),
        ]
    ):
        job = Monitor(spark, tmp_path, refresh_every=2)
        file = {
            "file_path": str(batch_id),
            "arrived_at": at(200 * batch_id),
            "body": body,
        }
        job.write(make_df(spark, schemas.RAW_LOGS, [file]), make_micro_batch(batch_id))
        published_counts.append(values(job.result(), "record_count"))
    assert published_counts == [[], [], [2], [2], [4]]


def test_refresh_rereads_old_partition_only_after_update(spark, tmp_path):
    job = Monitor(spark, tmp_path, refresh_every=1)
    job.history.start_from(history(spark, [{"peak_vram_usage": 99.0}]))
    batch_ids = itertools.count()

    def ingest_file(second, vram_usage):
        file = {
            "file_path": f"{second}",
            "arrived_at": at(second),
            "body": make_json_record(vram_usage),
        }
        job.write(
            make_df(spark, schemas.RAW_LOGS, [file]), make_micro_batch(next(batch_ids))
        )
        return values(job.result(), "record_count", "vram_exceed_count")

    assert [
        ingest_file(second, 10)
        for second in (0, 600, SECONDS_PER_DAY, SECONDS_PER_DAY + 600)
    ][-1] == [(5, 1)]
    assert job.history.table.partitions() == [
        "2026-03-08",
        "202603090155",
        "open",
        "undated",
    ]
    (undated_file,) = tmp_path.glob("history/*/period=undated/*.parquet")
    undated_file.write_bytes(b"made unreadable for the test")
    assert ingest_file(SECONDS_PER_DAY + 1200, 10) == [(6, 1)]
    assert ingest_file(1, 95) == [(6, 2)]


def test_replay_resumes_after_crash(spark, awkward_dir, tmp_path):
    class FailingAlertTransitions(AlertTransitions):
        def write(self, batch_df, micro_batch):
            if micro_batch.number == 1:
                raise Crash
            super().write(batch_df, micro_batch)

    with pytest.raises(StreamingQueryException, match="Crash"):
        FailingAlertTransitions(spark, tmp_path).replay(awkward_dir, micro_batches=3)
    result = AlertTransitions(spark, tmp_path).replay(awkward_dir)
    assert_matches_sql(result, "stream_alert_transitions", awkward_dir)


def test_processing_time_trigger_respects_files_per_trigger(spark, tmp_path):
    for second in range(5):
        write_landing_file(tmp_path / "landing", second, make_json_record(second))
    job = TriggerBatches(spark, tmp_path / "output")
    stream_df = landing.stream_files(
        spark, str(tmp_path / "landing"), files_per_trigger=2
    )
    query = job.start(stream_df, interval_s=0.2)
    query.processAllAvailable()
    query.stop()
    expected = [(0, 2, 0.5), (1, 2, 2.5), (2, 1, 4.0)]
    assert values(job.result(), "batch_id", "files", "avg_vram_usage") == expected


@pytest.fixture
def overdue_dir(tmp_path):
    """Write a ``raw_logs`` table of 11 files arriving three per second; the fourth is empty."""
    files = [
        {
            "file_path": f"{n:02d}",
            "arrived_at": at(n // 3),
            "body": "" if n == 3 else make_json_record(n),
        }
        for n in reversed(range(11))
    ]
    return write_tables(tmp_path / "data", raw_logs=files)


def test_rate_limited_replay_appends_once_per_trigger(spark, overdue_dir, tmp_path):
    job = TriggerBatches(spark, tmp_path / "output")
    result = job.replay_triggers(
        overdue_dir, files_per_trigger=6, micro_batches=1, interval_s=0.1
    )
    assert values(result, "batch_id", "files") == [(0, 5), (1, 5)]
    assert job.history.table.version == 2


def test_sliding_window_counts_very_late_rows_and_compacts_old_partitions(
    spark, tmp_path
):
    job = SlidingLoad(spark, tmp_path)
    for batch_id, seconds in enumerate([[0], [1, 600], [3 * 3600], [2]]):
        batch_df = telemetry(
            spark, [make_reading(second, second) for second in seconds]
        )
        job.write(job.transform(batch_df), make_micro_batch(batch_id))
    assert values(job.result(), "window_start", "readings")[4] == (at(0), 3)
    assert values(job.slots.table.read(["202603080155"]), "readings") == [1, 2]


def test_micro_batch_appends_only_affected_windows(spark, tmp_path):
    job = EventWindows(spark, tmp_path)
    for second in (0, 1, 5):
        files_before = set(job.windows.table.read().inputFiles())
        job.write(
            telemetry(spark, [make_reading(second, second)]), make_micro_batch(second)
        )
        files_after = set(job.windows.table.read().inputFiles())
        assert (
            files_before < files_after
            and spark.read.parquet(*(files_after - files_before)).count() == 1
        )
    assert values(job.result(), "window_start", "readings") == [(at(0), 2), (at(5), 1)]


def test_readings_with_invalid_timestamps_are_partitioned_and_deduplicated(
    spark, tmp_path
):
    job = DedupeReadings(spark, tmp_path)
    for batch_id in (0, 1):
        rows = [
            make_reading(n + 100 * batch_id, batch_id) | {"timestamp": f"n/a {n}"}
            for n in range(30)
        ]
        job.write(telemetry(spark, rows), make_micro_batch(batch_id))
    assert values(job.result(), "file_id") == list(range(30))
    assert len(job.readings.table.partitions()) > 8


def test_monitor_ingests_file_weeks_older_than_latest(spark, tmp_path):
    for second in (30 * SECONDS_PER_DAY, 0):
        write_landing_file(tmp_path / "landing", second, make_json_record(50))
        job = Monitor(spark, tmp_path / "output")
        job.run(landing.stream_files(spark, str(tmp_path / "landing")))
    assert values(job.result(), "record_count") == [2]
