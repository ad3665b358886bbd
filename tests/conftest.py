"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sector_signals import build_session
from tests.support import LOW_THRESHOLDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so use one far from UTC that observes daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Lower all thresholds so that small inputs exercise the code paths for large and skewed data."""
    for name, value in LOW_THRESHOLDS.items():
        spark.conf.set(name, value)
    yield
    for name in LOW_THRESHOLDS:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test with the default thresholds and again with ``large_data_paths``."""
    if request.param == "large":
        request.getfixturevalue("large_data_paths")
