"""Helpers for comparing Spark results with DuckDB results and expected Python values."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def plain(value: Any) -> Any:
    """Recursively convert Spark or DuckDB structs to tuples and arrays to lists."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    if isinstance(value, list):
        return list(map(plain, value))
    return value


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    return sorted(
        map(plain, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as text. The plan is final if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _walk_plan(node: Any) -> Iterator[Any]:
    yield node
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


def _collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node for node in nodes if node.getClass().getSimpleName() == operator
    )
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    return sum(
        _collect_operator_metrics(df, "ShuffleExchangeExec", "shuffleRecordsWritten")
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows its file scans output after data skipping."""
    return sum(_collect_operator_metrics(df, "FileSourceScanExec", "numOutputRows"))


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of the DataFrame's input files."""
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return type(found) is type(expected) and found == expected


def _canonicalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB result, ignoring row order."""
    cursor = connect_duckdb(input_dir).execute(sql)
    column_names = [column[0] for column in cursor.description]
    assert df.columns == column_names
    converters = [
        _canonicalize_json if name == "properties" else plain for name in column_names
    ]

    def normalize_rows(rows: list) -> list[list]:
        values = (
            [convert(value) for convert, value in zip(converters, row, strict=True)]
            for row in rows
        )
        return sorted(values, key=_sort_key)

    actual = normalize_rows(df.collect())
    expected = normalize_rows(cursor.fetchall())
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"{input_dir}: {actual_row} should be {expected_row}"
    assert len(actual) == len(expected), input_dir
