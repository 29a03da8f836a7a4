"""Tests that compare sketch estimates and samples with exact results."""

from collections import defaultdict
from math import sqrt

from fleetgauge.operators import estimates
from fleetgauge.queries import estimates as queries
from fleetgauge.sources import catalog
from tests.support import (
    read_deduplicated_telemetry,
    read_rows,
    collect_rows,
    fetch_sql_rows,
    values,
)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies_by_node = defaultdict(list)
    for row in read_rows(data_dir, "telemetry"):
        if row["instance_id"] and row["ttft_ms"] is not None and row["ttft_ms"] >= 0:
            latencies_by_node[row["instance_id"]].append(row["ttft_ms"])
    result = collect_rows(queries.approx_latency_percentiles(spark, data_dir))
    assert sorted(row["instance_id"] for row in result) == sorted(latencies_by_node)
    for row in result:
        latencies = latencies_by_node[row["instance_id"]]
        assert row["value_count"] == len(latencies)
        for percentile in (50, 95, 99):
            lower_rank = sum(latency < row[f"p{percentile}"] for latency in latencies)
            upper_rank = sum(latency <= row[f"p{percentile}"] for latency in latencies)
            assert (
                100 * lower_rank / len(latencies) - 0.5
                <= percentile
                <= 100 * upper_rank / len(latencies) + 0.5
            )


def test_approx_distinct_node_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in fetch_sql_rows("history_hourly_rollup", data_dir):
        if row["instance_id"] and (hour := row["hour_start"]):
            for period in [
                ("hour", hour),
                ("day", hour.replace(hour=0)),
                ("total", None),
            ]:
                rows_by_period[period].append(row)
    result = collect_rows(queries.approx_active_nodes(spark, data_dir))
    assert len(result) == len(rows_by_period)
    for estimate in result:
        rows = rows_by_period[estimate["level"], estimate["period_start"]]
        active_count = len({row["instance_id"] for row in rows})
        overloaded_count = len(
            {row["instance_id"] for row in rows if row["vram_exceed_count"]}
        )
        assert estimate["record_count"] == sum(row["record_count"] for row in rows)
        assert abs(estimate["active_nodes"] - active_count) <= 0.05 * active_count
        assert (
            abs(estimate["overloaded_nodes"] - overloaded_count)
            <= 0.05 * overloaded_count
        )


def test_samples_source_readings_uniformly_per_node(spark, data_dir):
    rows_by_file_id = {
        row["file_id"]: row
        for row in read_deduplicated_telemetry(data_dir)
        if row["instance_id"]
    }
    populations = defaultdict(list)
    sampled_ids = defaultdict(list)
    for file_id in sorted(rows_by_file_id):
        populations[rows_by_file_id[file_id]["instance_id"]].append(file_id)
    relative_ranks = []
    for row in sorted(
        collect_rows(queries.node_reading_sample(spark, data_dir)), key=_get_file_id
    ):
        population = populations[row["instance_id"]]
        sampled_ids[row["instance_id"]].append(row["file_id"])
        assert row.pop("pick_no") == len(set(sampled_ids[row["instance_id"]]))
        assert row.pop("population") == len(population)
        assert row.pop("weight") == len(population) / min(len(population), 20)
        assert row.items() <= rows_by_file_id[row["file_id"]].items()
        relative_ranks.append(
            (population.index(row["file_id"]) + 0.5) / len(population)
        )
    assert all(
        len(sampled_ids[node]) == min(len(ids), 20) for node, ids in populations.items()
    )
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, awkward_dir):
    telemetry_df = catalog.telemetry(spark, awkward_dir)
    sampled_ids = values(estimates.sample_readings(telemetry_df), "file_id")
    assert (
        values(estimates.sample_readings(telemetry_df.repartition(5)), "file_id")
        == sampled_ids
    )
    assert (
        values(estimates.sample_readings(telemetry_df, seed=1), "file_id")
        != sampled_ids
    )


def _get_file_id(row):
    return row["file_id"]
