"""Bucketed Parquet folders, which Spark can join and group on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so each call temporarily registers the folder
as an external table. The files are plain Parquet and can be read without the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """The bucket count and key column of a hash-bucketed table."""

    count: int
    column: str

    def write(
        self, df: DataFrame, path: str, partition_by: str, options: Mapping[str, Any]
    ) -> None:
        """Write ``df`` to a new folder as bucketed Parquet.

        Unless ``df`` is already partitioned by bucket, each task writes to every bucket.
        """
        with _temporary_table_name(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, self.column).partitionBy(
                partition_by
            )
            writer.saveAsTable(table_name, format="parquet", path=path, **options)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a single partition folder as a bucketed table."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{escaped_path}' "
                f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"
            )
            return spark.table(table_name)
