"""Shared fixtures for the local Spark session and test data folders."""

import pytest

from playledger.session import build_session
from tests import odd_rows
from tests.support import LARGE_DATA_CONFIG, get_data_folder, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small", "as if large"])
def both_sizes(request, spark):
    with settings(spark, LARGE_DATA_CONFIG if request.param == "as if large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_data():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_rows.tables())
