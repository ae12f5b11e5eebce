"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.store import Store
from tests import awkward
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a DST time zone to verify that results are time zone independent."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("skyledger-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize over the sample tables and the edge-case tables (auto-broadcast disabled)."""
    if request.param == "awkward_dir":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
