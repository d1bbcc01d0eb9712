"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from kerbflow.operators import joins
from kerbflow.session import setting, start_session
from kerbflow.sources.warehouse import Warehouse
from tests import awkward_data
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST transitions; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), taxi_zones=[])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def salted_joins(spark, monkeypatch):
    """Force salted joins by disabling broadcasts and treating keys with a few dozen rows as hot."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 16)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
