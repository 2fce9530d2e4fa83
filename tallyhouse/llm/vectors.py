"""Pair query vectors with every row of a table, in tiles of bounded size.

Rows are hash-partitioned by ID into shards, and queries into blocks, so frequent labels or vectors
cannot cause skew. Each (shard, block) pair forms one tile. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.columns import all_not_null

_MAX_TASKS = 100_000


def filter_finite_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_columns``, dropping invalid rows.

    A row is invalid if any of these columns is null or its embedding has a non-finite component.
    """
    is_float = dict(df.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    typed_df = df.select(F.col("vec_id").cast("long"), vector, *extra_columns)
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return typed_df.where(all_not_null(typed_df.columns) & is_finite)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``vec_id``, choosing the one that sorts first by the other columns."""
    other_columns = F.struct(*(name for name in df.columns if name != "vec_id"))
    return (
        df.groupBy("vec_id")
        .agg(F.min(other_columns).alias("row"))
        .select("vec_id", "row.*")
    )


def count_partitions(num_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed to hold ``num_rows`` rows, at least one."""
    return max(math.ceil(num_rows / rows_per_partition), 1)


def assign_partition(num_partitions: int) -> Column:
    """Return a row's zero-based shard or block index, from the hash of its ``vec_id``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def group_evenly(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by a zero-based index column, distributing the groups evenly across tasks."""
    num_tasks = min(num_groups, _MAX_TASKS)
    assigned_df = df.withColumn("task", (F.col(column) % num_tasks).cast("int"))
    return assigned_df.repartitionById(num_tasks, "task").groupBy("task", column)


def search_tiles(
    sharded: DataFrame,
    shards: int,
    queries: DataFrame,
    blocks: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``search`` to every pair of ``shard`` and query block, and combine the results."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search(shard, block) if len(shard) and len(block) else schema.empty_table()
        )

    num_tiles = shards * blocks
    first_tile = F.col("shard") * blocks
    shard_tiles = F.sequence(first_tile, first_tile + blocks - 1)
    query_tiles = F.sequence(
        assign_partition(blocks), F.lit(num_tiles - 1), F.lit(blocks)
    )
    shard_groups, query_groups = (
        group_evenly(df.withColumn("tile", F.explode(tile_ids)), "tile", num_tiles)
        for df, tile_ids in ((sharded, shard_tiles), (queries, query_tiles))
    )
    return shard_groups.cogroup(query_groups).applyInArrow(
        search_tile, from_arrow_schema(schema)
    )
