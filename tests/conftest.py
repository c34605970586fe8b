"""Shared fixtures for the Spark session and test captures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbside.operators import chains, ordered, salting
from kerbside.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST. No result may depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.checkpoint.dir": f"{tmp_path_factory.getbasetemp()}/shared",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    """Return the folder that contains the captures."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def capture(data_folder: str) -> str:
    """Return the path to a capture of about 50,000 predictions."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_capture(data_folder: str) -> str:
    """Return the path to a capture large enough for evaluating estimates and models."""
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def awkward_capture(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write a small capture with many ties, nulls and boundary values, and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_capture(folder, awkward.tables())
    return str(folder)


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the operators' size thresholds so that a few dozen rows exceed the limit for one task."""
    monkeypatch.setattr(ordered, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(ordered, "MAX_BLOCK_ROWS", 25)
    monkeypatch.setattr(chains, "FOLD_ROWS", 25)
    monkeypatch.setattr(salting, "ROWS_PER_PART", 10)
