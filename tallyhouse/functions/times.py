"""Strict parsing of client-supplied timestamp strings.

A valid timestamp is a real date and time in ``YYYY-MM-DD HH:MM:SS`` format, with up to six
fractional digits and no time zone. Spark's cast is more lenient: it also accepts date-only strings,
padding, a ``T`` separator and time zone suffixes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

ONE_DAY = timedelta(days=1)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Extract the date from a valid timestamp string without parsing the time of day."""
    return F.substring(text, 1, 10).try_cast("date")


def is_valid_timestamp(text: ColumnOrName) -> Column:
    """Check whether the text is a valid timestamp. The result is never null."""
    return (
        as_column(text).rlike(_TIMESTAMP_PATTERN) & parse_date_prefix(text).isNotNull()
    )


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Parse the text as ``timestamp_ntz``, or return null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_on_or_after(text: ColumnOrName, day: date) -> Column:
    """Check whether a valid timestamp is on or after ``day``.

    Valid timestamps sort lexicographically, so the filter can use Parquet column statistics.
    """
    return as_column(text) >= day.isoformat()


def is_on_or_before(text: ColumnOrName, day: date) -> Column:
    """Check whether a valid timestamp is on or before ``day``. See :func:`is_on_or_after`."""
    return as_column(text) < (day + ONE_DAY).isoformat()


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, empty if ``end < start``."""
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())


def date_range(start: date, end: date) -> list[date]:
    """Return a list of dates from ``start`` to ``end`` inclusive, empty if ``end < start``."""
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]
