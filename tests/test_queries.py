"""Tests that queries match their reference SQL and handle empty tables."""

import pytest

from fleetgauge.queries import get_available_queries, load_reference_sql
from tests.support import assert_matches_sql, write_tables

QUERIES = get_available_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", [name for name in QUERIES if load_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected_count = 21 if name == "alert_threshold_sweep" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
