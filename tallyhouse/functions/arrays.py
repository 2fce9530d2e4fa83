"""Array expressions for sorted sets and daily values. Positions are 1-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.numbers import sum_of_known


def array_or_empty(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def sorted_distinct(value: ColumnOrName) -> Column:
    """Aggregate distinct values in ascending order, appending one null if any input is null."""
    values = F.sort_array(F.collect_set(value))
    return F.when(
        F.bool_or(F.isnull(value)), F.array_append(values, F.lit(None))
    ).otherwise(values)


def sorted_union(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distinct union in ascending order, nulls last. Null arrays count as empty."""
    return F.array_sort(F.array_union(array_or_empty(left), array_or_empty(right)))


def set_array_element(array: ColumnOrName, position: int, value: Column) -> Column:
    """Set the element at ``position``, padding any gap with zeros and keeping later elements."""
    array = array_or_empty(array)
    length = F.size(array)
    return F.concat(
        F.slice(array, 1, position - 1),
        F.array_repeat(F.lit(0.0), position - 1 - length),
        F.array(value.cast("double")),
        F.slice(array, position + 1, length),
    )


def add_elementwise(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two arrays element-wise, ignoring nulls. The result has the longer array's length."""
    return F.zip_with(array_or_empty(left), array_or_empty(right), sum_of_known)


def array_mean(array: ColumnOrName) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    return F.try_divide(
        F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x), F.size(array)
    )
