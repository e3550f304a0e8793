"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caretier.plans.datasets.training import build_and_validate_training_table
from caretier.plans.inputs import training_table_path
from caretier.runtime import local_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        default="mixed",
        help="what the jobs are compared with their SQL on: mixed, empty, single, "
        "or the name of a folder in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a fractional-hour UTC offset, to expose time zone dependencies."""
    settings = {
        # Retry a failed task once, since a cluster would retry it too.
        "spark.master": "local[8, 2]",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Query planning dominates test time, so the JVM's optimizing compiler doesn't pay off.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(cores=8, memory="6g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    """Return the path to the 100-member dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def built_table(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory containing the training table for 10,000 members, but no claims data."""
    folder = str(tmp_path_factory.mktemp("built"))
    training_df, provenance, _ = build_and_validate_training_table(
        spark, str(data_root / "sf0.1"), folder
    )
    provenance.release(training_df, training_table_path(folder))
    return folder


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles use many tasks, as they would at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
