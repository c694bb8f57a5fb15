"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with daylight saving time; results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("shoptrail tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about ten thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with nulls, ties, duplicates and boundary values, and return its path."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def working_tables(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], set[str]]:
    """Isolate the shared workspace from other sessions and return a function that lists its working folders."""
    workspace_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        "shoptrail.sources.workspace.shared_folder", lambda _: str(workspace_dir)
    )
    return lambda: set(map(str, workspace_dir.iterdir()))
