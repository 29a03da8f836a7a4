"""Tests for the serving database, using an embedded Derby instance."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from fleetgauge.sources.database import Relation, configured_or_temporary
from tests.support import at, make_df, values

NAMES_RELATION = Relation(
    "names", {"id": "bigint", "name": "string"}, key="id", required=["name"]
)


@pytest.fixture
def database(spark):
    with configured_or_temporary(spark) as database:
        yield database


def names(spark, **ids):
    return make_df(
        spark,
        NAMES_RELATION.schema,
        [{"id": id_, "name": name} for name, id_ in ids.items()],
    )


def test_cluster_requires_database_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="database.url"), configured_or_temporary(
        spark
    ):
        pass


def test_insert_skips_existing_keys(spark, database):
    database.create(NAMES_RELATION)
    database.insert(NAMES_RELATION, names(spark, a=1))
    database.insert(NAMES_RELATION, names(spark, changed=1, b=10**12))
    assert values(database.read(NAMES_RELATION), "id", "name") == [
        (1, "a"),
        (10**12, "b"),
    ]
    assert database.read(NAMES_RELATION).rdd.getNumPartitions() > 1


def test_replace_rows_preserves_key_and_not_null_constraints(spark, database):
    database.create(NAMES_RELATION)
    database.insert(NAMES_RELATION, names(spark, a=1))
    database.replace_rows(NAMES_RELATION, names(spark, b=2))
    for invalid_row in ("(2, 'the key again')", "(3, NULL)"):
        with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
            database.execute(
                "INSERT INTO names VALUES (9, 'rolled back')",
                f"INSERT INTO names VALUES {invalid_row}",
            )
    assert values(database.read(NAMES_RELATION), "id", "name") == [(2, "b")]
