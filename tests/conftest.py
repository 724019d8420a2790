"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory of sample datasets."""

from __future__ import annotations

import pytest
from dishlake.schema import WAREHOUSE_TABLES
from dishlake.sources.scratch import ScratchFolder
from tests.support import local_session, sample_dir


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the data set in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return sample_dir(request.config.getoption("--sample"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables_dir(request) -> str:
    """Parametrize a test over the sample data and a small edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark, "test") as folder:
        yield folder
