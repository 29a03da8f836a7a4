import os
from pathlib import Path

import pytest

from fleetgauge.plans.skew import MAX_BROADCAST_BYTES_SETTING, MIN_HOT_ROWS_SETTING
from fleetgauge.session import build_session
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_dir):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture
def split(spark):
    """Lower the hot-key threshold, disable lookup broadcasts, and set a non-UTC time zone."""
    overrides = {
        MIN_HOT_ROWS_SETTING: "6",
        MAX_BROADCAST_BYTES_SETTING: "0",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with ``split``."""
    if request.param == "awkward":
        request.getfixturevalue("split")
    return request.getfixturevalue(f"{request.param}_dir")
