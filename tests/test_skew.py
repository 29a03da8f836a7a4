"""Tests that hot keys are detected and distributed across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgauge.plans import picks
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.skew import (
    MAX_BROADCAST_BYTES_SETTING,
    HotKeys,
    join_lookup,
    without,
)
from fleetgauge.queries import quality, series
from tests.support import assert_matches_sql, make_df, settings, values

pytestmark = pytest.mark.usefixtures("split")

SCHEMA = {"node": "string", "label": "string", "id": "bigint", "value": "int"}
ORDER_COLUMNS = ["label", "id"]
ROW_COUNT = 1200


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: about a third of rows share one key and a third have a null key.

    The ``label`` sort column includes nulls and special characters.
    """
    rng = random.Random(3)
    records = [
        {
            "node": rng.choice(["pool", None, f"node-{rng.randrange(40)}"]),
            "label": rng.choice([None, "", 'a"b', "a\\", "～", "\U0001f600", "z"]),
            "id": id_,
            "value": rng.choice([None, rng.randint(-9, 9)]),
        }
        for id_ in rng.sample(range(-(10**15), 10**15), ROW_COUNT)
    ]
    return make_df(spark, SCHEMA, records)


@pytest.fixture
def order(rows, split):
    return SplitOrder.fit(rows, ["node"], ORDER_COLUMNS)


def make_reference_window():
    return Window.partitionBy("node").orderBy(*ORDER_COLUMNS)


def assert_same_columns(actual, expected):
    assert values(actual, *expected.columns) == values(expected, *expected.columns)


def test_only_keys_above_skew_threshold_are_hot(rows):
    hot_keys = HotKeys.find(rows, ["node"])
    assert set(values(rows.filter(hot_keys.matches), "node")) == {"pool", None}
    assert not HotKeys.find(rows, ["id"])


def test_block_sizes_are_bounded(rows, order):
    block_sizes = values(
        order.in_blocks(rows).groupBy("node", order.block).count(), "count"
    )
    assert sum(block_sizes) == ROW_COUNT
    assert max(block_sizes) <= ROW_COUNT / 8


def test_partition_count_scales_with_row_count_for_skewed_and_unskewed_keys(spark):
    df = spark.range(12_000).selectExpr(
        "id", "IF(id < 6000, -1 - id % 10, id % 1500) AS node"
    )
    with settings(spark, {"spark.fleetgauge.taskRows": "200"}):
        (unskewed_df, _), (skewed_df, hot_keys) = HotKeys.find(df, ["node"]).divide(df)
        numbered_df = SplitOrder.around(hot_keys, skewed_df, ["id"]).number(
            skewed_df, "place"
        )
    assert values(numbered_df, "id", "place") == [
        (id_, id_ // 10 + 1) for id_ in range(6000)
    ]
    for subset_df in (unskewed_df, numbered_df):
        partition_sizes = values(
            subset_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (
            sum(partition_sizes) == 6000
            and len(partition_sizes) > 20
            and max(partition_sizes) < 6000 / 8
        )


@pytest.mark.parametrize("query", [series.alert_lead_up, quality.arrival_lag_report])
def test_smaller_task_size_does_not_change_results(spark, awkward_dir, query):
    with settings(spark, {"spark.fleetgauge.taskRows": "40"}):
        assert_matches_sql(query(spark, awkward_dir), query.__name__, awkward_dir)


def test_running_aggregates_match_reference_window(rows, order):
    result = order.running(rows, {"sum": "value"}, {"max": "value"}, {"total": "value"})
    reference_columns = {
        "sum": F.sum("value").over(make_reference_window()),
        "max": F.max("value").over(make_reference_window()),
        "total": F.sum("value").over(Window.partitionBy("node")),
    }
    assert_same_columns(result, rows.withColumns(reference_columns))


@pytest.mark.parametrize("reach", [1, 200])
def test_lag_and_lead_cross_block_boundaries(rows, order, reach):
    def build_lag_lead_columns(window):
        return {
            "back": F.lag("id", reach).over(window),
            "ahead": F.lead("id", reach).over(window),
        }

    result = order.nearby(rows, build_lag_lead_columns, before=reach, after=reach)
    assert_same_columns(
        result, rows.withColumns(build_lag_lead_columns(make_reference_window()))
    )


def test_global_row_numbers_are_consecutive(rows):
    sorted_rows = values(
        picks.with_row_number(rows, ORDER_COLUMNS), *ORDER_COLUMNS, "position"
    )
    assert [row[-1] for row in sorted_rows] == list(range(1, ROW_COUNT + 1))


def test_last_rows_match_below_and_above_window_group_limit_threshold(spark, rows):
    map_side_df = picks.get_last_rows(rows, ["node"], ORDER_COLUMNS, 150)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        blockwise_df = picks.get_last_rows(rows, ["node"], ORDER_COLUMNS, 150)
    assert_same_columns(blockwise_df, map_side_df)


@pytest.mark.parametrize("max_bytes", ["0", "1000000"])
def test_join_lookup_matches_inner_join_with_and_without_broadcast(
    spark, rows, max_bytes
):
    lookup_df = rows.groupBy("node").count()
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: max_bytes}):
        assert_same_columns(
            join_lookup(rows, lookup_df, ["node"]), rows.join(lookup_df, "node")
        )


def test_anti_join_is_null_safe(spark, rows):
    excluded_keys_df = make_df(spark, SCHEMA, [{"node": None}, {"node": "pool"}])
    assert_same_columns(
        without(rows, excluded_keys_df, ["node"]), rows.filter("node != 'pool'")
    )
