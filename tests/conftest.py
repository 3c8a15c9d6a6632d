"""Shared fixtures for the Spark session and the market data directories."""

import gc
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward_market import generate_edge_case_market, write_market_data
from tickloom.session import build_session

# Every example runs Spark jobs, so limit the number of examples and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


def pytest_unconfigure():
    # Hypothesis leaves a GC callback that keeps all modules alive, which DuckDB reports as a leak at exit.
    gc.callbacks.clear()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC, with DST and a half-hour offset, to catch time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the sample data directory, preferring the variant with extra nulls and duplicates if it exists."""
    return str(
        next(path for name in ("odd", "sf0.01") if (path := data_root / name).exists())
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_market_data(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_market_data(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
