"""Numeric expressions for tiers, ratios and sums."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def tier(value: ColumnOrName, thresholds: Mapping[str, float], default: str) -> Column:
    """Return the label of the highest threshold that ``value`` exceeds.

    Fall back to ``default`` if ``value`` is null or exceeds no threshold.
    """
    value = as_column(value)
    label = F.lit(default)
    for name in sorted(thresholds, key=thresholds.get):
        label = F.when(value > thresholds[name], name).otherwise(label)
    return label


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, treating a zero divisor as 1. Return null if either operand is null."""
    divisor = as_column(divisor).cast("double")
    return as_column(dividend).cast("double") / F.when(divisor == 0, 1.0).otherwise(
        divisor
    )


def sum_of_known(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two values with SQL SUM semantics: ignore nulls, and return null if both are null."""
    left, right = as_column(left), as_column(right)
    return F.coalesce(left + right, left, right)
