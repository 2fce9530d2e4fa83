"""Helpers for multi-column schemas, predicates and sort orders."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return all_of(F.isnotnull(name) for name in names)


def descending_order(names: Iterable[str]) -> list[Column]:
    """Return descending sort expressions for the columns, with nulls last."""
    return [F.desc_nulls_last(name) for name in names]
