"""Boundary tests for the complex reports, using small inputs and hand-computed results."""

import math

import pytest

from fleetgauge.queries import dashboard, quality, series, summary
from tests.support import (
    at,
    history_rows,
    make_reading,
    format_timestamp,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_telemetry_rows(*readings):
    """Build telemetry rows with sequential file IDs from (second, fields) tuples."""
    return [
        make_reading(n, second, **fields)
        for n, (second, fields) in enumerate(readings, 1)
    ]


def make_usage_fields(percent, **fields):
    return {"vram_usage_percent": percent, **fields}


def test_lead_up_window_includes_start_and_excludes_alert_onset(run):
    rows = make_telemetry_rows(
        (-0.000001, make_usage_fields(10.0)),
        (0, make_usage_fields(20.0, kv_cache_evictions=2)),
        (59, make_usage_fields(94.0)),
        (60, make_usage_fields(94.99, kv_cache_evictions=5)),
        (60, make_usage_fields(95.0)),
        (61, make_usage_fields(99.0)),
        (0, make_usage_fields(95.0, node="new")),
    )
    result = run(series.alert_lead_up, telemetry=rows + rows[1:2])
    columns = ["file_id", "lead_readings", "avg_vram_usage", "kv_evictions"]
    assert values(result, *columns) == [(5, 2, 57.0, 2), (7, 0, None, None)]


def test_episode_ends_on_null_or_gap_over_one_minute(run):
    peaks = {0: 91.0, 60: 99.0, 120.000001: 92.0, 125: None, 130: 90.01, 135: 90.0}
    rows = [
        {"last_update_time": format_timestamp(s), "peak_vram_usage": p}
        for s, p in peaks.items()
    ]
    result = run(series.pressure_episodes, perf_history=history_rows(rows))
    assert values(
        result, "kind", "first_id", "ended_at", "record_count", "peak_vram_usage"
    ) == [
        ("overload", 1, at(60), 2, 99.0),
        ("overload", 3, at(120.000001), 1, 92.0),
        ("overload", 5, at(130), 1, 90.01),
    ]


def test_as_of_join_is_inclusive_and_breaks_ties_by_highest_id(run):
    timestamps = [
        format_timestamp(20),
        format_timestamp(10),
        format_timestamp(10),
        "n/a",
    ]
    requests = [
        {"request_id": request_id, "instance_id": node, "requested_at": at(second)}
        for request_id, (node, second) in enumerate(
            [("a", 9), ("a", 10), ("a", 25.5), (None, 30)]
        )
    ]
    states = history_rows([{"last_update_time": timestamp} for timestamp in timestamps])
    result = run(
        dashboard.history_request_as_of, perf_history=states, history_requests=requests
    )
    expected = [(0, None, None), (1, 3, 0.0), (2, 1, 5.5), (3, None, None)]
    assert values(result, "request_id", "history_id", "age_s") == expected


def test_resample_forward_fills_for_less_than_one_minute(run):
    rows = make_telemetry_rows(
        (0, make_usage_fields(1.0)),
        (0, make_usage_fields(None)),
        (70.5, make_usage_fields(3.0)),
    )
    result = run(series.series_resample_fill, telemetry=rows)
    assert values(result, "tick", "file_id", "vram_usage_percent", "age_s") == [
        *[(at(tick), 2, None, tick) for tick in range(0, 60, 5)],
        *[(at(tick), 3, 3.0, tick - 70.5) for tick in range(75, 135, 5)],
    ]


def test_snapshot_refreshes_every_twelve_non_empty_batches_and_retains_inactive_nodes(
    run,
):
    rows = [
        (10 * batch, make_usage_fields(91.0 if batch < 3 else 50.0))
        for batch in range(25)
    ]
    rows += [(4, {"node": "brief", "ttft_ms": 300.0}), (5, {"node": None})]
    result = run(
        summary.summary_refresh_snapshots, telemetry=make_telemetry_rows(*rows)
    )
    columns = [
        "refresh_no",
        "instance_id",
        "last_batch_start",
        "record_count",
        "health_score",
    ]
    assert values(result, *columns) == [
        (1, "a", at(110), 12, 15.0),
        (1, "brief", at(110), 1, 10.0),
        (2, "a", at(230), 24, 7.5),
        (2, "brief", at(230), 1, 10.0),
    ]


def test_lag_report_uses_lower_median_and_treats_equal_timestamps_as_in_order(run):
    lags = [(0, 60.000001), (1, 60), (10, -2), (10, 30)]
    rows = [(second, {"delay": delay}) for second, delay in lags]
    rows = make_telemetry_rows(*rows, (0, {"node": "fast", "delay": -30.000001}))
    result = run(quality.arrival_lag_report, telemetry=rows + rows)
    assert values(result, *result.columns) == [
        ("a", 4, -2.0, 30.0, 60.000001, 1, 2, False),
        ("fast", 1, -30.000001, -30.000001, -30.000001, 0, 0, True),
    ]


def test_spike_requires_thirty_baseline_readings_with_nonzero_variance(run):
    baseline = [99.0, 101.0] * 15
    stddev = math.sqrt(30 / 29)
    latencies_by_node = {
        "above": [*baseline, 0.0, 104.07],
        "below": [*baseline, 104.06],
        "flat": [*[100.0] * 30, 900.0],
        "short": [*baseline[1:], 900.0],
    }
    rows = [
        (second, {"node": node, "ttft_ms": latency})
        for node, latencies in latencies_by_node.items()
        for second, latency in enumerate(latencies)
    ]
    result = run(series.ttft_spikes, telemetry=make_telemetry_rows(*rows))
    ((node, *stats),) = values(result, "instance_id", "baseline_mean", "z_score")
    assert (node, stats) == ("above", pytest.approx([100.0, 4.07 / stddev]))
