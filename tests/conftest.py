"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskqueue.session import build_session
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A shared local SparkSession, set to a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root folder of the test data, with one subfolder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    """Data folder with a few hundred accounts."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    """Data folder with a few thousand accounts."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Data folder with tens of thousands of accounts."""
    return str(data_root / "sf0.1")


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, so that small shuffles still split groups across tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
