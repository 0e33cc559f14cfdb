"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hailgrid.session import get_session
from tests import odd_data
from tests.samples import write_data_folder


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session with a non-UTC time zone, to catch time-zone-dependent results."""
    session = get_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample data with about 2,000 trips."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample data with about 20,000 trips, enough for estimates and models."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with ties, boundary values and invalid records."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    """A fresh output path for a job."""
    return str(tmp_path / "output")
