from __future__ import annotations

import os

import pytest

from funnelwright.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from funnelwright.session import build_session, session_settings
from tests.datasets import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Fail on accidental cross joins caused by a missing join condition.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(tmp_path_factory):
    """Return a factory that writes a data folder from rows given per table. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("dataset"), **tables)


@pytest.fixture
def hot_keys_everywhere(spark):
    """Lower the hot key threshold so that small datasets exercise the skew-handling code paths."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def small_tasks(spark):
    """Limit tasks to 100 rows so that small datasets exercise the code paths for large tables."""
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        yield
