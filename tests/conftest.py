"""Shared fixtures for the local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with one registered model and all other tables empty."""
    tables = {name: [] for name in awkward.make_tables()}
    tables["model_versions"] = [awkward.make_logistic_version(1)]
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
