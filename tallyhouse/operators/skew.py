"""Joins and row numbering that stay parallel when the data is skewed by hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 40_000
_COPIES_PER_CHUNK = 10_000


def compute_task_count(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that keeps tasks within ``rows_per_task`` and stays low for small inputs.

    Large inputs get at least the shuffle partition count, because a join reshuffles the side with
    fewer partitions.
    """
    if rows > rows_per_task:
        return max(math.ceil(rows / rows_per_task), get_shuffle_partitions(spark))
    return max(
        min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK), 2
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join that lets Spark split hot keys in ``rows``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on its partitioning. That fails when ``other`` is aggregated on
    the same keys, or when a downstream grouping includes them. Joining on a struct of the keys
    prevents Spark from sharing the join's partitioning with upstream or downstream operators.
    """
    key_struct = F.struct(*keys)
    has_key = all_not_null(keys)
    if how in ("inner", "left_semi"):
        rows = rows.filter(has_key)
    right = other.filter(has_key).withColumn("_packed", key_struct).drop(*keys)
    return rows.join(right, key_struct == F.col("_packed"), how).drop("_packed")


def full_join_snapshot(
    snapshot: DataFrame, updates: DataFrame, keys: Sequence[str], hashed: bool = False
) -> DataFrame:
    """Full outer join a snapshot with one period's updates. Keys must be unique on both sides.

    By default Spark sorts both sides. If ``hashed``, a shuffle hash join holds each task's updates
    in memory and streams the snapshot instead. Use it when the snapshot has buckets of bounded
    size: every update becomes a row of the next snapshot's bucket, so the same bound applies.
    """
    return snapshot.join(
        updates.hint("shuffle_hash") if hashed else updates, list(keys), "full"
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based row number per key in the given order. Null keys group like other values.

    Rows are counted per key first. Keys that fit in one task use a regular ``row_number`` window.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    hot_key_counts = _count_rows_per_key(df, keys).filter(
        F.col("_rows") > rows_per_task
    )
    hot_keys, metrics = materialize_with_metrics(
        hot_key_counts.select(F.struct(*keys).alias("_hot"), "_rows"),
        rows=F.sum("_rows"),
    )
    if not metrics["rows"]:
        return df.withColumn(output_col, row_number)
    is_hot = F.struct(*keys) == F.col("_hot")
    num_tasks = compute_task_count(df.sparkSession, metrics["rows"], rows_per_task)
    ranges = _compute_row_number_ranges(
        df.join(hot_keys, is_hot, "left_semi"), keys, order_by, num_tasks
    )
    # Split heavily duplicated rows into chunks and repartition them before the final explode.
    chunk_starts = F.explode(F.sequence("_first", "_last", F.lit(_COPIES_PER_CHUNK)))
    chunk_row_numbers = F.sequence(
        "_start", F.least(F.col("_start") + _COPIES_PER_CHUNK - 1, "_last")
    )
    chunks = ranges.withColumn("_start", chunk_starts).repartition(
        num_tasks, "_key", "_start"
    )
    hot_rows = chunks.select(
        *df.columns, F.explode(chunk_row_numbers.cast("array<int>")).alias(output_col)
    )
    return (
        df.join(hot_keys, is_hot, "left_anti")
        .withColumn(output_col, row_number)
        .union(hot_rows)
    )


def _compute_row_number_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], num_partitions: int
) -> DataFrame:
    """Return each distinct row with the ``_first`` and ``_last`` row number of its duplicates.

    Range partitioning splits each hot key while preserving the sort order. Rows are numbered
    within their partition and then offset by the key's row count in preceding partitions.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    partitioned = materialize(
        distinct_rows.repartitionByRange(num_partitions, *keys, *order_by).withColumns(
            {"_key": F.struct(*keys), "_slice": F.spark_partition_id()}
        )
    )
    key_window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_key", "_slice")
        .agg(F.sum("_copies").alias("_rows"))
        .select(
            "_key", "_slice", F.sum("_rows").over(preceding_window).alias("_offset")
        )
        .filter(F.isnotnull("_offset"))
    )
    cumulative_window = (
        Window.partitionBy("_key", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: only a partition's first key can continue from an earlier partition, so
    # there is at most one offset per partition.
    return (
        partitioned.join(F.broadcast(offsets), ["_key", "_slice"], "left")
        .withColumn(
            "_last",
            F.coalesce("_offset", F.lit(0)) + F.sum("_copies").over(cumulative_window),
        )
        .withColumn("_first", F.col("_last") - F.col("_copies") + 1)
    )


class SaltedCache:
    """A cached DataFrame for iterative joins on the same key.

    The rows are partitioned, sorted and cached once, so each iteration shuffles only its own state.
    Spark cannot split a cached partition, so hot keys are salted beforehand.
    ``rows`` should be materialized, because a lost executor's partitions are recomputed from it.
    """

    def __init__(self, rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK):
        key_counts = _count_rows_per_key(rows, [key])
        total_rows, max_key_rows = (
            n or 0 for n in key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
        )
        self._key = key
        self._join_keys = [key]
        self._hot_keys = None
        if max_key_rows > rows_per_task:
            salt_counts = key_counts.select(
                key, F.ceil(F.col("_rows") / rows_per_task).alias("_salts")
            )
            self._hot_keys = materialize(salt_counts.filter(F.col("_salts") > 1))
            self._join_keys = [key, "_salt"]
            rows = self._salted(rows, F.pmod(F.xxhash64(*rows.columns), "_salts"))
        num_tasks = compute_task_count(rows.sparkSession, total_rows, rows_per_task)
        partitioned = rows.repartition(num_tasks, *self._join_keys)
        self._rows = partitioned.sortWithinPartitions(*self._join_keys).persist()
        # Populate the cache eagerly; Spark only reuses its partitioning once it is materialized.
        self._rows.count()

    def __enter__(self) -> SaltedCache:
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        """Inner-join the cached rows with ``other`` on the join key."""
        if self._hot_keys is not None:
            other = self._salted(
                other, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
            )
        return self._rows.join(other, self._join_keys).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(self._hot_keys, self._key, "left").fillna(
            1, "_salts"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")
