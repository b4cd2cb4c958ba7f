"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fuelcast.session import build_session
from tests.odd_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # With tiny tables, zeroing default-sized buffers would dominate the runtime.
        "spark.buffer.pageSize": "2m",
        "spark.broadcast.blockSize": "256k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Row counts come from stage metrics, and a full status store evicts even the newest skipped stages.
        "spark.ui.retainedStages": "1000000",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("fuelcast-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


def _get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
