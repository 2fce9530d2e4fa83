"""Shared fixtures for the Spark session, input directories and warehouses."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.cli import Query
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.session import create_local_session
from tallyhouse.sources.tables import Warehouse
from tests import awkward
from tests.builders import write_inputs

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, to expose zone-dependent results."""
    session = create_local_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_generated_input_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_inputs() -> str:
    """Return the directory of tables generated at scale factor 0.01."""
    return _get_generated_input_dir("sf0.01")


@pytest.fixture(scope="session")
def large_inputs() -> str:
    """Return the directory of tables generated at scale factor 0.1, for tests needing more data."""
    return _get_generated_input_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def on_all_inputs(
    spark: SparkSession, sample_inputs: str, awkward_inputs: str, empty_inputs: str
) -> Callable[[Query], list[tuple[str, DataFrame]]]:
    """Return a function that runs a query concurrently on sample, edge-case and empty inputs."""
    input_dirs = [sample_inputs, awkward_inputs, empty_inputs]

    def run_query(query: Query) -> list[tuple[str, DataFrame]]:
        results = run_concurrently(
            spark, *(partial(query, spark, input_dir) for input_dir in input_dirs)
        )
        return list(zip(input_dirs, results, strict=True))

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Record every DataFrame written to a table or to scratch space during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return written_dfs
