"""Tests that batch jobs keep their tables correct across reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import upkeep
from fleetgauge.jobs.history import OPEN, HistoryTable
from fleetgauge.jobs.minutes import MinuteTable
from fleetgauge.jobs.rebuild import Rebuild
from fleetgauge.jobs.summary import SummaryTable
from fleetgauge.operators.batches import aggregate_by_arrival_window
from fleetgauge.queries import summary
from fleetgauge.sources import catalog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_micro_batch,
    history,
    make_reading,
    collect_rows,
    telemetry,
    format_timestamp,
    values,
)


def test_late_reading_updates_closed_batch_and_preserves_id(spark, tmp_path):
    def merge(batch_id, *readings):
        HistoryTable(spark, tmp_path).merge(
            telemetry(spark, readings), make_micro_batch(batch_id)
        )
        return values(
            HistoryTable(spark, tmp_path).read(), "id", "batch_start", "avg_ttft_ms"
        )

    closed_row, open_row = merge(
        0, make_reading(1, 0, ttft_ms=1.0), make_reading(2, 600, ttft_ms=5.0)
    )
    assert values(HistoryTable(spark, tmp_path).table.read([OPEN]), "batch_start") == [
        at(600)
    ]
    *existing_rows, inserted_row = merge(
        1, make_reading(3, 4, ttft_ms=1.01), make_reading(4, 605, ttft_ms=7.0)
    )
    assert existing_rows == [(closed_row[0], at(0), 1.01), open_row]
    assert inserted_row[1:] == (at(605), 7.0)


def test_refresh_with_empty_history_preserves_existing_summary(spark, tmp_path):
    SummaryTable(spark, tmp_path).refresh(history(spark, [{"instance_id": "retired"}]))
    for rows in ([{"peak_vram_usage": 99.0}], []):
        SummaryTable(spark, tmp_path).refresh(history(spark, rows))
    summary_df = (
        SummaryTable(spark, tmp_path).table.read().filter("computed_at IS NOT NULL")
    )
    assert values(summary_df, "instance_id", "health_score") == [("a", 60.0)]


def test_applying_micro_batch_is_idempotent(spark, tmp_path):
    for batch_id, node in [(0, "a"), (0, "a"), (1, "b"), (2, "a"), (1, "b")]:
        history_df = history(spark, [{"instance_id": node}])
        SummaryTable(spark, tmp_path).apply(history_df, make_micro_batch(batch_id))
    counts = values(SummaryTable(spark, tmp_path).read(), "instance_id", "record_count")
    assert counts == [("a", 2), ("b", 1)]


def test_incremental_summary_is_independent_of_batch_count(
    spark, awkward_dir, tmp_path
):
    for num_batches in (3, 5):
        result = summary.node_summary_incremental(
            spark, awkward_dir, tmp_path, num_batches
        )
        assert_matches_sql(result, "node_summary_incremental", awkward_dir)
    with pytest.raises(ValueError, match="at least one"):
        summary.node_summary_incremental(spark, awkward_dir, tmp_path, deliveries=0)


def test_rebuild_from_duplicated_telemetry_produces_same_tables(
    spark, awkward_dir, tmp_path
):
    def run_rebuild(df):
        rebuild = Rebuild(spark, tmp_path)
        rebuild.run(df)
        return collect_rows(rebuild.history.read()), collect_rows(
            rebuild.summary.read()
        )

    telemetry_df = catalog.telemetry(spark, awkward_dir)
    for actual, expected in zip(
        run_rebuild(telemetry_df.union(telemetry_df)), run_rebuild(telemetry_df)
    ):
        assert_same_rows(actual, expected)
    rebuild = Rebuild(spark, tmp_path)
    assert {"1969-12-31", "2026-03-08"} <= set(rebuild.history.table.partitions())
    assert set(values(rebuild.set_aside.read(), "reason")) == {
        "no_instance",
        "invalid_time",
    }


def test_compaction_rewrites_only_selected_partition(spark, tmp_path):
    def get_files_by_partition(table):
        return {day: table.read([day]).inputFiles() for day in table.partitions()}

    rows = [
        {"last_update_time": timestamp}
        for timestamp in (format_timestamp(0), format_timestamp(86400), "n/a")
    ] * 10
    files_before = get_files_by_partition(
        upkeep.compact_days(history(spark, rows).repartition(5), tmp_path).table
    )
    table = upkeep.compact_days(
        history(spark, rows * 2), tmp_path, days=[date(2026, 3, 9)]
    ).table
    assert [len(paths) for paths in files_before.values()] == [1, 1, 1]
    assert [
        day
        for day, paths in get_files_by_partition(table).items()
        if paths != files_before[day]
    ] == ["2026-03-09"]
    assert values(table.read().groupBy("period").count(), "count") == [10, 10, 20]


def test_overlapping_repairs_count_late_readings_once(spark, awkward_dir, tmp_path):
    telemetry_df = catalog.telemetry(spark, awkward_dir)
    MinuteTable(spark, tmp_path).publish(telemetry_df)
    for repair_df in (
        telemetry_df.filter(F.col("arrived_at") < at(500)),
        telemetry_df,
        telemetry_df,
    ):
        MinuteTable(spark, tmp_path).repair(repair_df)
    assert_matches_sql(
        MinuteTable(spark, tmp_path).read(), "late_window_repair", awkward_dir
    )


def test_inventory_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    inputs = catalog.inventory(spark, awkward_dir), catalog.telemetry(
        spark, awkward_dir
    )
    upkeep.merge_inventory(*inputs, tmp_path)
    merged = upkeep.merge_inventory(*inputs, tmp_path)
    assert_matches_sql(merged.read(), "node_inventory_upsert", awkward_dir)


def test_out_of_order_micro_batches_are_applied_exactly_once(spark, tmp_path):
    for batch_id in (3, 1, 3, 0, 2, 1):
        SummaryTable(spark, tmp_path).apply(
            history(spark, [{}]), make_micro_batch(batch_id)
        )
    summary_table = SummaryTable(spark, tmp_path)
    assert values(summary_table.read(), "record_count") == [4]
    assert summary_table.table.note("applied", None) == {"stream": [[0, 3]]}


def test_catch_up_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    batches_df = aggregate_by_arrival_window(
        catalog.telemetry(spark, awkward_dir).dropna(subset="instance_id")
    )
    SummaryTable(spark, tmp_path).refresh(catalog.history(spark, awkward_dir))
    is_recent = F.col("batch_start") > at(900)
    is_pool_node = F.col("instance_id").endswith("pool")
    for predicate in (is_recent, is_pool_node, F.lit(True)):
        SummaryTable(spark, tmp_path).catch_up(
            batches_df.filter(predicate), deliveries=1
        )
    result = SummaryTable(spark, tmp_path).read()
    assert_matches_sql(result, "node_summary_incremental", awkward_dir)


def test_compaction_overwrites_emptied_and_undated_partitions(spark, tmp_path):
    rows = [{"last_update_time": format_timestamp(86400 * day)} for day in range(3)] + [
        {}
    ]
    upkeep.compact_days(history(spark, rows), tmp_path)
    compacted = upkeep.compact_days(
        history(spark, [{}, {}]), tmp_path, [date(2026, 3, 9), None]
    )
    counts = values(compacted.table.read().groupBy("period").count(), "period", "count")
    assert counts == [("2026-03-08", 1), ("2026-03-10", 1), ("undated", 2)]


def test_publish_preserves_other_minutes_in_same_hour(spark, tmp_path):
    MinuteTable(spark, tmp_path).publish(telemetry(spark, [make_reading(1, 180)]))
    MinuteTable(spark, tmp_path).repair(
        telemetry(spark, [make_reading(2, 181, delay=90)])
    )
    MinuteTable(spark, tmp_path).publish(telemetry(spark, [make_reading(3, 300)]))
    minutes = values(
        MinuteTable(spark, tmp_path).read(), "minute_start", "readings", "outcome"
    )
    assert minutes == [(at(180), 2, "updated"), (at(300), 1, "unchanged")]
