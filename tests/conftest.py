"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from tests.support import awkward
from tests.support.session import build_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables large enough to train a model on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of tables with edge cases, dirty data and hot keys."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
