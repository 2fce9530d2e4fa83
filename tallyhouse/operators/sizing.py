"""Keep task sizes bounded as the data grows, so that sorts and aggregations do not spill."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

WIDE_ROWS_PER_TASK = 250_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# These limits are in compressed bytes; the data is 10 to 30 times larger in task memory.
_MAX_PARTITION_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.files.maxPartitionBytes": 16 << 20,
}

# Per session with active contexts: its original settings and the required partition counts
# (the session's baseline, then one per context).
_active_contexts: dict[SparkSession, tuple[dict[str, str | None], list[int]]] = {}
_lock = Lock()


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for the largest input.

    The inputs are counted first, and nothing changes if all are small. Adaptive query execution
    still coalesces small shuffle partitions. Contexts may overlap across threads, and the original
    session settings are restored when the last one exits. Plans executed later are not affected.
    """
    spark = inputs[0].sparkSession
    num_partitions = math.ceil(max(df.count() for df in inputs) / WIDE_ROWS_PER_TASK)
    if num_partitions <= 1:
        yield
        return
    with _lock:
        if spark not in _active_contexts:
            original_settings = {
                name: spark.conf.get(name, None)
                for name in (_INITIAL_PARTITIONS_KEY, *_MAX_PARTITION_BYTES)
            }
            for name, max_bytes in _MAX_PARTITION_BYTES.items():
                spark.conf.set(name, min(_parse_bytes(spark.conf.get(name)), max_bytes))
            _active_contexts[spark] = original_settings, [
                int(
                    original_settings[_INITIAL_PARTITIONS_KEY]
                    or get_shuffle_partitions(spark)
                )
            ]
        original_settings, partition_counts = _active_contexts[spark]
        partition_counts.append(num_partitions)
        spark.conf.set(_INITIAL_PARTITIONS_KEY, max(partition_counts))
    try:
        yield
    finally:
        with _lock:
            partition_counts.remove(num_partitions)
            if len(partition_counts) > 1:
                spark.conf.set(_INITIAL_PARTITIONS_KEY, max(partition_counts))
            else:
                del _active_contexts[spark]
                _restore_settings(spark, original_settings)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def spread(
    df: DataFrame, keys: Sequence[ColumnOrName], rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, sized for the number of ``rows`` that the next step will produce.

    Spark sizes tasks by input bytes, which does not account for row explosion within a task.
    """
    if rows <= rows_per_task:
        return df.repartition(*keys)
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(rows / rows_per_task), default_parallelism), *keys
    )


def assign_batches(
    df: DataFrame, sizes: DataFrame, salt_columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Replace the ``home`` grouping key with a ``batch`` ID, splitting oversized groups.

    ``sizes`` has one or more workload ``size`` values per ``home``. A group whose total exceeds
    ``batch_size`` is hashed into several batches by ``salt_columns``; others get one batch each.
    """
    batch_counts = sizes.groupBy("home").agg(
        F.ceil(F.sum("size") / batch_size).alias("_pieces")
    )
    # Safe to broadcast: each oversized group would fill a task, so there are fewer than tasks.
    oversized_groups = F.broadcast(materialize(batch_counts.filter("_pieces > 1")))
    batch_id = F.xxhash64("home", F.pmod(F.xxhash64(*salt_columns), "_pieces"))
    return (
        df.join(oversized_groups, "home", "left")
        .withColumn("batch", batch_id)
        .drop("home", "_pieces")
    )
