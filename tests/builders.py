"""Build small test inputs from Python values. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import to_ddl
from tallyhouse.sources.inputs import ALL_INPUTS, Input

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def _to_arrow_table(source: Input, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in source.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(
    input_dir: Path, tables: Mapping[str, Iterable[Mapping[str, Any]]]
) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(exist_ok=True)
    for source in ALL_INPUTS:
        pq.write_table(
            _to_arrow_table(source, tables.get(source.name, [])),
            input_dir / source.file_name,
        )
    return str(input_dir)


def write_inbox_file(
    input_dir: str, inbox: Path, source: Input, part: int, num_parts: int
) -> None:
    """Write every ``num_parts``-th row of a table, starting at row ``part``, to an inbox file."""
    table = pq.read_table(f"{input_dir}/{source.file_name}")
    (inbox / source.file_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(table[part::num_parts], inbox / source.file_name / f"{part}.parquet")


def create_input_df(
    spark: SparkSession, source: Input, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the input table's declared schema."""
    return spark.createDataFrame(_to_arrow_table(source, rows), to_ddl(source.columns))


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_request(user_id: int, event_time: str) -> dict[str, Any]:
    """Build a request log row whose ``received_at`` equals its event time."""
    return {
        "user_id": user_id,
        "event_time": event_time,
        "received_at": datetime.fromisoformat(event_time),
    }


def inject_task_failure(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Make evaluating ``column`` fail the task on rows that match ``condition``."""
    return df.withColumn(
        column,
        F.when(condition, F.raise_error("injected failure")).otherwise(F.col(column)),
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
