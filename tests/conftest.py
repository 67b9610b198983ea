from __future__ import annotations

import os

import pytest

from orbitscreen.runtime import build_session
from orbitscreen.sources.warehouse import Warehouse
from tests import odd_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with a fractional-hour offset exposes code that confuses local time with UTC.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On local disk, listing a few dozen directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(odd_tables.make_all_tables(), []),
    )


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
