"""Fixtures for the shared SparkSession, the sample tables and the edge-case tables."""

import os
from pathlib import Path

import pytest

from shelfcast.session import start_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(scale_factor: str) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of sf0.001 and sf0.01"
    )
    return str(Path(root) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
