"""Shared Spark session and data directory fixtures for the query tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import create_local_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def spread(spark):
    """Disable auto-broadcast and partition coalescing to plan small tables like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, which are large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the directories of populated tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def any_dir(request) -> str:
    """Parametrize a test over all data directories, including the one with empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")
