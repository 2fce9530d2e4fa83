"""Exactly-once micro-batch writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same batch ID (``number``)."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        """The progress marker to commit together with this batch's writes to a table."""
        return {f"{self.stream}_batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been committed to the table."""
        return all(
            table.progress(name, -1) < batch_id for name, batch_id in self.mark.items()
        )


def create_batch_writer(
    warehouse: Warehouse,
    rows: DataFrame,
    stream_name: str,
    process_batch: Callable[[Warehouse, MicroBatch], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` for each batch and checkpoints in the warehouse.

    Spark cannot prune source columns from within ``process_batch``, so project ``rows`` beforehand.
    Files that the stream wrote and later superseded are deleted when the next batch begins.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_warehouse.discard_superseded()
        process_batch(stream_warehouse, MicroBatch(batch_df, stream_name, batch_id))

    # Use a separate instance so cleanup cannot delete loads other jobs stage through the caller's.
    stream_warehouse = Warehouse(warehouse.spark, warehouse.folder.path)
    checkpoint = warehouse.folder / "_streams" / stream_name
    return rows.writeStream.option("checkpointLocation", checkpoint.path).foreachBatch(
        on_batch
    )
