"""Tests for ML models, using NumPy reference results or accuracy on held-out rows."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fleetgauge.operators import models, predictions
from fleetgauge.queries import models as queries
from tests.support import (
    assert_same_rows,
    read_deduplicated_telemetry,
    history,
    group_series_by_node,
    read_rows,
    make_reading,
    collect_rows,
    telemetry,
    values,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def get_eligible_gpu_model_data(data_dir, columns, is_valid=lambda *metrics: True):
    """Yield (GPU model, rows, matrix of ``columns``) for models with 100+ complete, valid rows."""
    rows_by_model = defaultdict(list)
    for row in read_deduplicated_telemetry(data_dir):
        metrics = [row[column] for column in columns]
        if row["gpu_model"] and None not in metrics and is_valid(*metrics):
            rows_by_model[row["gpu_model"]].append(row)
    for gpu_model, rows in rows_by_model.items():
        if len(rows) >= 100:
            yield gpu_model, rows, np.array(
                [[row[name] for name in columns] for row in rows], float
            )


def test_load_model_matches_least_squares(spark, data_dir):
    def is_valid(vram, queue, evictions, ttft):
        return 0 <= vram <= 100 and queue >= 0 and evictions >= 0 and ttft > 0

    columns = [
        "vram_usage_percent",
        "request_queue_len",
        "kv_cache_evictions",
        "ttft_ms",
    ]
    expected = []
    for gpu_model, rows, matrix in get_eligible_gpu_model_data(
        data_dir, columns, is_valid
    ):
        design = np.c_[np.ones(len(rows)), matrix[:, :3]]
        target = matrix[:, 3]
        coefs = np.linalg.lstsq(design, target)[0]
        mse = np.mean((target - design @ coefs) ** 2)
        expected.append(
            (gpu_model, len(rows), *coefs, np.sqrt(mse), 1 - mse / target.var())
        )
    result = queries.ttft_load_model(spark, data_dir)
    assert expected
    assert_same_rows(
        collect_rows(result), [dict(zip(result.columns, row)) for row in expected]
    )


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, data_dir):
    expected = []
    for gpu_model, rows, matrix in get_eligible_gpu_model_data(
        data_dir, models.ANOMALY_METRICS
    ):
        centred = matrix - matrix.mean(axis=0)
        scores = (centred @ np.linalg.inv(np.cov(matrix.T)) * centred).sum(axis=1)
        expected += [
            (r["file_id"], r["instance_id"], gpu_model, s) for r, s in zip(rows, scores)
        ]
    result = queries.telemetry_anomaly_scores(spark, data_dir)
    anomalies = [dict(zip(result.columns, row)) for row in expected if row[-1] > 25]
    assert anomalies
    assert_same_rows(collect_rows(result), anomalies)


@pytest.fixture(scope="module")
def degenerate(spark):
    """Return telemetry for three GPU models, each with one constant or collinear metric."""
    overrides_by_model = {
        "no evictions": lambda n: {"kv_cache_evictions": 0},
        "collinear": lambda n: {"vram_usage_percent": 10.1 + 0.3 * (n % 17)},
        "flat ttft": lambda n: {"ttft_ms": 123.1},
    }
    rows = [
        make_reading(
            1000 * index + n,
            n,
            gpu_model=gpu_model,
            vram_usage_percent=float(n % 97),
            request_queue_len=n % 17,
            kv_cache_evictions=n % 5,
            kv_cache_hit_rate=n % 7 / 10,
            throughput_tokens_s=n * n % 101,
            ttft_ms=100.0 + n % 13,
        )
        | make_override(n)
        for index, (gpu_model, make_override) in enumerate(overrides_by_model.items())
        for n in range(150)
    ]
    return telemetry(spark, rows).repartition(7)


def test_rank_deficient_fit_returns_nulls(degenerate):
    fit_columns = [
        "intercept",
        "vram_coef",
        "queue_coef",
        "eviction_coef",
        "rmse",
        "r2",
    ]
    collinear, constant_target, constant_feature = values(
        models.fit_ttft_load_model(degenerate), "gpu_model", *fit_columns
    )
    assert collinear[1:] == constant_feature[1:] == (None,) * 6
    assert constant_target[1:] == pytest.approx((123.1, 0, 0, 0, 0, None), abs=1e-9)


def test_singular_covariance_yields_no_anomalies(degenerate):
    assert set(
        values(models.detect_anomalies(degenerate, min_score=0), "gpu_model")
    ) == {"no evictions"}


def test_clusters_have_lower_inertia_than_vram_quartiles(spark, large_dir):
    nodes_pdf = queries.node_behavior_clusters(spark, large_dir).toPandas()
    nodes_pdf = nodes_pdf.sort_values(["avg_vram_usage", "instance_id"]).set_index(
        "instance_id"
    )
    history_pdf = pd.DataFrame(read_rows(large_dir, "perf_history")).query(
        "instance_id != ''"
    )
    means = history_pdf.groupby("instance_id")[models.BEHAVIOR_FEATURES].mean().dropna()
    features = nodes_pdf[models.BEHAVIOR_FEATURES]
    pd.testing.assert_frame_equal(features.sort_index(), means)
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(nodes_pdf["cluster"]) == {0, 1, 2, 3}
    assert compute_inertia(nodes_pdf["cluster"]) <= 0.9 * compute_inertia(
        4 * np.arange(len(nodes_pdf)) // len(nodes_pdf)
    )


def test_nodes_with_identical_features_share_cluster(spark):
    rows = [
        {"instance_id": node} | dict.fromkeys(models.BEHAVIOR_FEATURES, 0.1)
        for node in "abc"
    ]
    clusters = values(models.cluster_node_behavior(history(spark, rows)), "cluster")
    assert len(clusters) == 3 and len(set(clusters)) == 1


@pytest.mark.parametrize("size", [1, 3])
def test_small_fleet_has_one_cluster_per_node(spark, size):
    rows = [
        {"instance_id": f"node-{index}"}
        | dict.fromkeys(models.BEHAVIOR_FEATURES, index / 10)
        for index in range(size)
    ]
    assert values(
        models.cluster_node_behavior(history(spark, rows)), "cluster"
    ) == list(range(size))


def test_clustering_handles_extreme_outlier(spark):
    rows = [
        {"instance_id": node} | dict.fromkeys(models.BEHAVIOR_FEATURES, 0.1)
        for node in "abc"
    ]
    rows[2]["avg_ttft_ms"] = 1.7e308
    nodes_df = models.cluster_node_behavior(history(spark, rows))
    clusters = dict(values(nodes_df, "instance_id", "cluster"))
    assert clusters["a"] == clusters["b"] != clusters["c"]


def overload_labels(data_dir):
    """Return the training and held-out examples as lists of (id, node, label) tuples."""
    rows = [
        row
        | {"peak": np.nan if row["peak_vram_usage"] is None else row["peak_vram_usage"]}
        for row in read_rows(data_dir, "perf_history")
    ]
    examples = sorted(
        (
            id_,
            node,
            int(
                any(
                    future_peak >= 95
                    for _, future_peak in points[index + 1 : index + 13]
                )
            ),
        )
        for node, points in group_series_by_node(rows, "peak").items()
        for index, (id_, peak) in enumerate(points[:-12])
        if peak < 95
    )
    train_size = (4 * len(examples) + 4) // 5
    return examples[:train_size], examples[train_size:]


def test_overload_prediction_scores_latest_20_percent(spark, awkward_dir, split):
    result = queries.overload_prediction(spark, awkward_dir)
    rows = values(result, *result.columns)
    assert [row[:3] for row in rows] == overload_labels(awkward_dir)[1]
    assert all(0 <= row[3] <= 1 for row in rows)


def test_overload_prediction_outperforms_base_rate(spark, large_dir):
    scored_pdf = queries.overload_prediction(spark, large_dir).toPandas()
    label = scored_pdf["label"]
    probability = scored_pdf["probability"]
    num_positives = label.sum()
    roc_auc = (probability.rank()[label == 1].mean() - (num_positives + 1) / 2) / (
        len(label) - num_positives
    )
    base_rate = np.mean([example[2] for example in overload_labels(large_dir)[0]])
    assert roc_auc >= 0.9
    assert ((probability - label) ** 2).mean() <= 0.7 * (
        (base_rate - label) ** 2
    ).mean()


def test_overload_probability_is_zero_without_positive_labels(spark):
    history_df = history(spark, [{"peak_vram_usage": 40.0 + n % 9} for n in range(62)])
    scored_df = predictions.predict_overload(
        predictions.build_overload_examples(history_df)
    )
    assert values(scored_df, "label", "probability") == [(0, 0.0)] * 10


def test_forecast_outperforms_last_value_baseline(spark, large_dir):
    series = group_series_by_node(
        read_rows(large_dir, "perf_history"), "avg_throughput"
    )
    naive_forecasts = sorted(
        (node, step, id_, actual, points[-13][1])
        for node, points in series.items()
        if len(points) >= 36
        for step, (id_, actual) in enumerate(points[-12:], 1)
    )
    result = queries.throughput_forecast(spark, large_dir)
    forecasts = values(result, *result.columns)
    assert [row[:4] for row in forecasts] == [row[:4] for row in naive_forecasts]

    def compute_mae(rows):
        return np.mean([abs(row[4] - row[3]) for row in rows])

    assert compute_mae(forecasts) <= 0.96 * compute_mae(naive_forecasts)


def test_held_out_values_do_not_leak_into_forecast(spark, awkward_dir, split):
    rows = read_rows(awkward_dir, "perf_history")
    series = group_series_by_node(rows, "avg_throughput")
    held_out_ids = {id_ for points in series.values() for id_, _ in points[-12:]}
    modified_rows = [
        row | {"avg_throughput": 1e6} if row["id"] in held_out_ids else row
        for row in rows
    ]
    before, after = (
        collect_rows(
            predictions.forecast_throughput(history(spark, input_rows)).drop("actual")
        )
        for input_rows in (rows, modified_rows)
    )
    assert before
    assert_same_rows(after, before)


def test_overflow_in_one_node_does_not_affect_other_forecasts(spark, awkward_dir):
    rows = read_rows(awkward_dir, "perf_history")
    # Synthetic throughput values chosen to overflow every sum.
    extremes = enumerate([1e308, -1e308] * 20)
    overflow_rows = [
        {"id": -n, "instance_id": "z", "avg_throughput": value} for n, value in extremes
    ]
    before, after = (
        collect_rows(
            predictions.forecast_throughput(history(spark, input_rows)).filter(
                "instance_id != 'z'"
            )
        )
        for input_rows in (rows, rows + overflow_rows)
    )
    assert_same_rows(after, before)
