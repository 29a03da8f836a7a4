"""Tests that recurrences and iterative algorithms match sequential reference implementations."""

from collections import defaultdict
from fractions import Fraction
from math import sqrt

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.operators import drift, latency, series
from fleetgauge.queries import series as series_queries
from fleetgauge.sources import catalog
from tests.support import (
    assert_same_rows,
    read_deduplicated_telemetry,
    history,
    history_rows,
    group_series_by_node,
    read_rows,
    make_reading,
    collect_rows,
    telemetry,
    values,
)


def to_fraction(number):
    return Fraction(repr(number))


def smoothed(rows, weight):
    for node, points in group_series_by_node(rows, "avg_vram_usage").items():
        ewma = points[0][1]
        for id_, value in points:
            ewma = weight * value + (1 - weight) * ewma
            yield {
                "id": id_,
                "instance_id": node,
                "avg_vram_usage": value,
                "smoothed_vram": ewma,
            }


def test_ewma_matches_reference(spark, data_dir):
    expected = list(smoothed(read_rows(data_dir, "perf_history"), 0.2))
    assert_same_rows(
        collect_rows(series_queries.vram_smoothed_trend(spark, data_dir)), expected
    )


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_ewma_propagates_extreme_value_across_chunks(spark, split, weight):
    rows = history_rows(
        [{"avg_vram_usage": value} for value in [1e150] + [50.0, 60.0] * 1000]
    )
    result = series.smoothed_vram(history(spark, rows), weight)
    assert_same_rows(collect_rows(result), list(smoothed(rows, weight)))


def test_ewma_preserves_constant_series_exactly(spark):
    result = series.smoothed_vram(history(spark, [{"avg_vram_usage": 77.7}] * 700))
    assert set(values(result, "smoothed_vram")) == {77.7}


def alarms(rows):
    for node, points in group_series_by_node(rows, "avg_ttft_ms").items():
        cusum = rows_since_alarm = alarm_no = 0
        for id_, value in points:
            cusum = max(0, cusum + to_fraction(value) - 200)
            rows_since_alarm = rows_since_alarm + 1
            if cusum > 3000:
                alarm_no += 1
                yield id_, node, alarm_no, float(cusum), rows_since_alarm
                cusum = rows_since_alarm = 0


def test_drift_alarms_match_reference(spark, data_dir):
    result = series_queries.ttft_drift_alarms(spark, data_dir)
    expected = sorted(alarms(read_rows(data_dir, "perf_history")))
    assert expected and values(result, *result.columns) == expected


def test_chunked_drift_alarms_match_reference(spark, data_dir):
    result = drift.detect_drift_alarms(catalog.history(spark, data_dir), chunk_rows=45)
    assert values(result, *result.columns) == sorted(
        alarms(read_rows(data_dir, "perf_history"))
    )


def test_cusum_equal_to_threshold_carries_across_blocks(spark, split):
    rows = [
        {"avg_ttft_ms": value}
        for value in [210.0] * 299 + [200.1] * 100 + [200.01, 1e30]
    ]
    result = drift.detect_drift_alarms(history(spark, rows))
    assert values(result, "alarm_no", "debt_ms", "rows_taken") == [
        (1, 3000.01, 400),
        (2, 1e30, 1),
    ]


@given(st.lists(st.integers(-12, 12), min_size=1, max_size=40), st.integers(0, 10))
def test_cusum_block_summary_matches_sequential_scan(deltas, initial_cusum):
    cusum = initial_cusum
    for delta in deltas:
        cusum = cusum + delta if 0 <= cusum + delta <= 10 else 0
    assert (
        drift.apply_cusum_block(
            initial_cusum, *drift.summarize_cusum_block(iter(deltas), 10), 10
        )
        == cusum
    )


def test_robust_baseline_matches_reference(spark, data_dir):
    ttft_by_node = defaultdict(list)
    for row in read_deduplicated_telemetry(data_dir):
        if row["instance_id"] and (row["ttft_ms"] or 0) > 0:
            ttft_by_node[row["instance_id"]].append(to_fraction(row["ttft_ms"]))

    def compute_mean_and_variance(samples):
        mean = sum(samples) / len(samples)
        return mean, sum((value - mean) ** 2 for value in samples) / len(samples)

    expected = []
    for node, samples in ttft_by_node.items():
        retained, rounds = samples, 0
        for _ in range(10):
            mean, variance = compute_mean_and_variance(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            retained, rounds = inliers, rounds + (len(inliers) < len(retained))
        mean, variance = compute_mean_and_variance(retained)
        expected.append(
            (node, len(samples), len(retained), rounds, float(mean), sqrt(variance))
        )
    result = series_queries.ttft_robust_baseline(spark, data_dir)
    assert_same_rows(
        collect_rows(result), [dict(zip(result.columns, row)) for row in expected]
    )


def test_sigma_clipping_keeps_boundary_value_and_stops_after_ten_rounds(spark):
    ttft_by_node = {
        "line": [100.1] * 9 + [300.7],
        "tail": [1.0] * 50 + [10.0**n for n in range(1, 14)],
    }
    pairs = [
        (node, value) for node, samples in ttft_by_node.items() for value in samples
    ]
    rows = [
        make_reading(n, n, node, ttft_ms=value) for n, (node, value) in enumerate(pairs)
    ]
    result = latency.compute_robust_baseline(telemetry(spark, rows))
    expected = [("line", 10, 0), ("tail", 53, 10)]
    assert values(result, "instance_id", "kept_count", "rounds") == expected
