"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from fleetgauge.operators.summary import summarize_nodes
from fleetgauge.plans import scratch
from fleetgauge.queries import dashboard, quality, series, summary
from fleetgauge.sources import catalog
from tests.support import settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def whole_summary(spark, data_dir):
    return summarize_nodes(catalog.history(spark, data_dir))


@pytest.mark.parametrize("query", [whole_summary, quality.telemetry_field_profile])
def test_aggregates_use_one_scan_and_one_shuffle_with_partial_aggregation(
    plan_of, query
):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_" in plan.partition("Exchange")[2]


def test_scan_prunes_unused_columns(plan_of):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(summary.vram_severity_mix)
    )
    assert columns == "instance_id:string,peak_vram_usage:double"


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (dashboard.node_detail_trend, "EqualTo(instance_id,vLLM-Node-pool)"),
        (summary.cluster_cards, "StringStartsWith(instance_id,vLLM-Node-)"),
    ],
)
def test_node_filters_are_pushed_down(plan_of, query, pushed):
    assert pushed in plan_of(query)


@pytest.mark.parametrize(
    "query", [dashboard.recent_rows_per_node, dashboard.live_chart_series]
)
def test_window_group_limit_runs_before_first_shuffle(plan_of, query):
    assert "WindowGroupLimit" in plan_of(query).rpartition("Exchange")[2]


def test_latest_metrics_feed_avoids_global_sort(plan_of):
    plan = plan_of(dashboard.latest_metrics_feed)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_checkpoints_and_scratch_paths_use_configured_directory(spark, shared_dir):
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    df = scratch.materialize(spark.range(3))
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert scratch.new_scratch_path(spark, "trial").startswith(f"{shared_dir}/")


@pytest.mark.parametrize(
    "query",
    [series.alert_lead_up, quality.arrival_lag_report, series.ttft_drift_alarms],
)
def test_unskewed_input_uses_one_shuffle_and_no_checkpoint_or_python_udf(
    plan_of, query
):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert not re.search("ExistingRDD|Python|Pandas|Arrow", plan)
