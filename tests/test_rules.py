"""Tests for business rules, using hand-calculated expected values."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from fleetgauge.functions import exact, health, text, times
from fleetgauge.operators import dashboard, inventory, reports, serving
from fleetgauge.operators.summary import summarize_nodes
from tests.awkward import INVALID_TIMES
from tests.support import make_df, history, values


def applied(spark, expression, data_type, inputs):
    """Evaluate ``expression`` with ``inputs`` as column ``x`` and return results in input order."""
    rows = [{"place": index, "x": value} for index, value in enumerate(inputs)]
    result_df = make_df(spark, {"place": "int", "x": data_type}, rows).withColumn(
        "y", expression
    )
    return [result for _, result in values(result_df, "place", "y")]


def node(instance_id, *batches):
    """Build a node's history rows from (peak VRAM usage, evictions, average TTFT) tuples."""
    columns = ("peak_vram_usage", "kv_evictions_in_batch", "avg_ttft_ms")
    return [
        {"instance_id": instance_id, **dict(zip(columns, batch))} for batch in batches
    ]


def test_health_scores(spark):
    rows = [
        *node("capped", *[(99.0, 1, 700.0)] * 7),
        *node(
            "mixed",
            (95.0, 0, 250.0),
            (85.0, 3, None),
            (91.0, None, 300.0),
            (None, 0, 150.0),
        ),
        *node("no latency", (50.0, 0, None)),
        *node("on the lines", (90.0, 0, 200.0)),
    ]
    summary_df = summarize_nodes(history(spark, rows))
    columns = ["instance_id", "avg_ttft_ms", "vram_high_duration_min", "health_score"]
    assert values(summary_df, *columns) == [
        ("capped", 700.0, 0.6, 100.0),
        ("mixed", 233.33, 0.2, 40.8),
        ("no latency", None, 0.0, 0.0),
        ("on the lines", 200.0, 0.0, 0.0),
    ]


def test_band_boundaries_match_policy_thresholds(spark):
    peaks = [95.0, 94.96, 94.9, 80.0, 79.9, None]
    severities = applied(spark, health.vram_severity("x"), "double", peaks)
    assert severities == ["CRITICAL", "CRITICAL", "HIGH", "HIGH", "Normal", "Normal"]
    health_bands = applied(
        spark, health.health_band("x"), "double", [50.0, 50.1, 20.0, 20.1]
    )
    assert health_bands == ["Warning", "Critical", "Normal", "Warning"]
    cache_bands = applied(
        spark, health.cache_band("x"), "double", [0.801, 0.8, 0.6, None]
    )
    assert cache_bands == ["good", "fair", "poor", "poor"]


def test_memory_alert_requires_critical_unrounded_peak(spark):
    rows = [
        *node("a", (99.0, 5), (94.96, 5)),
        *node("b", (95.05, None)),
        *node("", (99.0, 1)),
    ]
    alerts_df = dashboard.build_memory_alerts(
        dashboard.get_latest_rows(history(spark, rows))
    )
    ((instance_id, detail),) = values(alerts_df, "instance_id", "detail")
    assert instance_id == "b"
    assert detail.startswith("Peak VRAM: 95.1% — KV evictions: 0 —")


def test_formats_counts_and_percentages(spark):
    counts = applied(
        spark, text.abbreviate_count("x"), "bigint", [999, 1050, 999_999, 12 * 10**9]
    )
    assert counts == ["999", "1.1K", "1000.0K", "12.0B"]
    rates = applied(spark, text.format_percent("x"), "double", [0.5005, -0.0001, None])
    assert rates == ["50.1%", "0.0%", "—"]


def test_trend_buffer_deduplicates_only_consecutive_timestamps(spark):
    history_df = history(
        spark, [{"last_update_time": time} for time in [*"aab", None, None, *"ba"]]
    )
    assert values(dashboard.build_trend_buffer(history_df), "id") == [1, 3, 4, 5, 6, 7]
    assert values(
        dashboard.build_trend_buffer(history_df, points=2), "position", "id"
    ) == [(1, 6), (2, 7)]


def test_short_chart_is_left_padded(spark):
    chart_df = dashboard.build_initial_charts(
        history(spark, node("a", (1.0,), (None,), (3.0,))), slots=5
    )
    assert values(chart_df, "slot", "vram") == [
        (1, None),
        (2, None),
        (3, 1.0),
        (4, 0.0),
        (5, 3.0),
    ]


def test_inactive_node_is_excluded_from_feed_but_kept_in_latest_per_node(spark):
    history_df = history(spark, [{"instance_id": name} for name in "qabab"])
    assert values(
        serving.get_latest_feed(history_df, 4), "position", "instance_id"
    ) == [(1, "b"), (2, "a")]
    assert values(
        serving.get_latest_per_node(history_df, 4).filter("NOT in_feed"), "instance_id"
    ) == ["q"]


def test_name_collisions_ignore_case_whitespace_and_unicode_form(spark):
    names = [
        "z\u00fcrich-1",
        "zu\u0308rich-1",
        " ZURICH-1",
        " ZURICH-1",
        "zurich-2",
        "zurich 2",
    ]
    collisions_df = inventory.find_name_collisions(
        history(spark, [{"instance_id": name} for name in names])
    )
    assert values(collisions_df, "usual_name", "spellings") == [(" ZURICH-1", 3)] * 3


def test_rankings_reject_unsupported_columns(spark):
    with pytest.raises(ValueError, match="gpu_model"):
        reports.rankings(summarize_nodes(history(spark, [])), ["gpu_model"])


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    inputs = ["2024-02-29T23:59:59.5", *INVALID_TIMES]
    parsed = applied(spark, times.parse_time("x"), "string", inputs)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59, 500_000)] + [None] * len(
        INVALID_TIMES
    )


def test_slots_are_aligned_before_and_after_unix_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 58), datetime(1970, 1, 1, 0, 0, 5)]
    slot_starts = applied(spark, times.slot_start("x", 5), "timestamp_ntz", timestamps)
    assert slot_starts == [datetime(1969, 12, 31, 23, 59, 55), timestamps[1]]


def test_period_names_sort_chronologically(spark):
    timestamps = [datetime(999, 1, 2, 3, 4, 59), datetime(2026, 12, 31, 23, 55)]
    names = applied(spark, times.period("x"), "timestamp_ntz", timestamps)
    assert names == ["099901020300", "202612312355"]


@pytest.mark.parametrize("partitions", [1, 16])
def test_decimal_mean_matches_python_decimal_regardless_of_row_order(spark, partitions):
    rng = Random(5)
    groups = [
        [Decimal(rng.randint(-(10**6), 10**6)).scaleb(-decimals) for _ in range(size)]
        for decimals in (2, 3, 6)
        for size in (1, 2, 4, 6) * 100
    ]
    rows = [
        {"group": key, "x": float(x)} for key, group in enumerate(groups) for x in group
    ]
    shuffled_df = make_df(spark, {"group": "int", "x": "double"}, rows).repartition(
        partitions
    )
    means_df = shuffled_df.groupBy("group").agg(
        exact.decimal_mean("x", 2).alias("mean")
    )
    two_places = Decimal("0.01")
    expected = [
        (sum(group) / len(group)).quantize(two_places, ROUND_HALF_UP)
        for group in groups
    ]
    assert values(means_df, "group", "mean") == list(enumerate(map(float, expected)))


@pytest.mark.parametrize(
    ("numbers", "decimals", "mean"),
    [
        ([1.0049999999], 2, 1.0),
        ([1.00499999999999, 1.00500000000001], 2, 1.01),
        ([0.0001, 0.0002, 0.0012], 3, 0.001),
        ([-2.67499999999995], 2, -2.67),
        ([1e-10], None, 1e-10),
        ([3e-200, 1e-200], None, 2e-200),
    ],
)
def test_decimal_mean_preserves_input_precision(spark, numbers, decimals, mean):
    df = make_df(spark, {"x": "double"}, [{"x": number} for number in numbers])
    assert df.agg(exact.decimal_mean("x", decimals)).first()[0] == pytest.approx(
        mean, 1e-15, 0
    )
