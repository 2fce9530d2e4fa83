"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing rows there cuts their lineage in a way that survives the loss of any executor. It also
shows Spark their real size, which it needs in order to choose a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.sources.folders import Folder, OwnedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOW_DISK_USAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# A materialized DataFrame and the values of its named aggregate metrics.
DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder. Only local sessions default to a temporary one."""
    context = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise WarehouseError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch folder in shared storage."""
    return OwnedFolder.within(get_checkpoint_folder(spark) / "tallyhouse", f"{prefix}-")


def _write_with_metrics(
    rows: DataFrame, folder: Folder, metrics: dict[str, Column]
) -> DataFrameWithMetrics:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    (rows.observe(observation, *metric_columns) if metrics else rows).write.parquet(
        folder.path
    )
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return materialized, observation.get if metrics else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so reuse does not recompute it."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> DataFrameWithMetrics:
    """Materialize a DataFrame and compute the given aggregate metrics in the same pass."""
    return _write_with_metrics(
        rows, create_scratch_folder(rows.sparkSession, "rows"), metrics
    )


class MaterializedResult:
    """Like :func:`materialize_with_metrics`, but lets the caller delete the data later."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        self._folder = create_scratch_folder(rows.sparkSession, "rows")
        self.rows, self.measured = _write_with_metrics(rows, self._folder, metrics)

    def discard(self) -> None:
        """Delete the materialized data. No plan that reads it may run afterwards."""
        self._folder.discard()


@contextmanager
def temporary(rows: DataFrame, /, **metrics: Column) -> Iterator[DataFrameWithMetrics]:
    """Like :func:`materialize_with_metrics`, but delete the data when the ``with`` block exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_with_metrics(rows, folder, metrics)
    finally:
        folder.discard()


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and per-job shuffle file cleanup to reduce disk usage.

    Spark otherwise keeps a job's shuffle files until its plan is garbage collected.
    """
    original_settings = {
        name: spark.conf.get(name) for name in _LOW_DISK_USAGE_SETTINGS
    }
    try:
        for name, value in _LOW_DISK_USAGE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class IterationState:
    """The state of an iterative computation. Only the latest version is kept on disk."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
        """Materialize ``rows`` as the new state and return the values of the given metrics."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "state"
        )
        self.rows, metric_values = _write_with_metrics(rows, self._folder, metrics)
        if previous_folder is not None:
            previous_folder.discard()
        return metric_values
