"""Tests for table snapshot isolation, atomic commits and idempotent writes."""

import pytest
from pyspark.errors import PySparkException

from fleetgauge.sources import tables
from fleetgauge.sources.files import Location
from fleetgauge.sources.tables import Delivery, Table
from tests.support import make_micro_batch, make_df, values

SCHEMA = {"node": "string", "site": "string", "load": "int"}


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, tmp_path / "table", SCHEMA, "site")


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in records]
    )


def read_load_values(table):
    return values(table.read(), "load")


def test_unwritten_table_is_empty(open_table):
    assert dict(open_table().read().dtypes) == SCHEMA
    assert read_load_values(open_table()) == []


def test_published_table_can_be_opened_by_path(spark, open_table, rows):
    table = open_table()
    assert Table.published_at(spark, table.path) is None
    table.append(rows(("a", "east", 1)))
    assert Table.published_at(spark, table.path).read().collect() == [("a", "east", 1)]


def test_micro_batch_append_is_idempotent_after_reopening(open_table, rows):
    for batch_id in (0, 1, 1, 0):
        open_table().append(rows(("a", "east", batch_id)), make_micro_batch(batch_id))
    open_table().append(rows(("a", "east", 7)), Delivery("another stream"))
    assert read_load_values(open_table()) == [0, 1, 7]


def test_reader_keeps_snapshot_when_table_is_replaced(open_table, rows):
    writer = open_table()
    writer.append(rows(("a", "east", 1), ("b", "west", 2)))
    reader = open_table()
    writer.replace(rows(("c", "east", 3)))
    assert read_load_values(reader) == [1, 2]
    assert read_load_values(open_table()) == [3]


def test_failed_write_is_not_committed(open_table, rows):
    open_table().append(rows(("a", "east", 1)))
    zero_load_df = rows(("b", "east", 2), ("c", "west", 0))
    failing_df = zero_load_df.selectExpr("node", "site", "2 / load AS load")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        open_table().replace(failing_df, make_micro_batch(0))
    assert read_load_values(open_table()) == [1]
    assert not open_table().has(make_micro_batch(0))


def test_empty_append_writes_nothing(open_table, rows, tmp_path):
    open_table().append(rows())
    assert open_table().version == 0
    assert not list(tmp_path.glob("table/*"))


def test_upsert_matches_null_keys_and_preserves_other_partitions(open_table, rows):
    table = open_table()
    table.append(rows((None, None, 1), ("a", None, 2), ("a", "east", 3)))
    east_files_before = table.read(["east"]).inputFiles()
    table.upsert(rows((None, None, 4), ("b", "west", 5)), ["node", "site"])
    assert read_load_values(table) == [2, 3, 4, 5]
    assert table.read(["east"]).inputFiles() == east_files_before
    assert table.partitions(changed_after=1) == [tables.NULL_PARTITION, "west"]


def test_concurrent_writer_fails_without_overwriting_first_commit(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(("a", "east", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("b", "east", 2)))
    assert read_load_values(open_table()) == [1]


def test_writer_compacts_small_appends_and_deletes_only_its_own_files(
    open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLDER", 2)
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    open_table().append(rows(("a", "east", 0)))
    (previous_run_folder,) = tmp_path.glob("table/write=*")

    table = open_table()
    for load in (1, 2, 3, 4):
        table.append(rows(("a", "east", load)))
    assert read_load_values(open_table()) == [0, 1, 2, 3, 4]
    assert len(list(tmp_path.glob("table/write=*"))) == 3

    table.replace(rows(("a", "east", 5)))
    assert len(list(tmp_path.glob("table/write=*"))) == 2
    assert table.superseded_folders() == [str(previous_run_folder)]


def test_discard_rejects_unowned_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location.of(spark, tmp_path).discard()
    assert tmp_path.exists()
