"""Parse and normalize free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

_CLOCK = r"\A\d+:\d+\z"


def contains_marker(text: ColumnOrName, marker: str) -> Column:
    """Check whether the text contains ``marker`` (case-sensitive). Return false for null input."""
    return F.coalesce(as_column(text).contains(marker), F.lit(False))


def is_clock(text: ColumnOrName) -> Column:
    """Check whether the text exactly matches ``<digits>:<digits>``. Return null for null input."""
    return as_column(text).rlike(_CLOCK)


def clock_to_minutes(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse an ``MM:SS`` duration into fractional minutes.

    Nulls are preserved. Malformed input fails the job if ``strict`` and returns null otherwise.
    """
    text = as_column(text)
    minutes = F.substring_index(text, ":", 1).try_cast("double")
    seconds = F.substring_index(text, ":", -1).try_cast("double")
    parsed = F.when(is_clock(text), minutes + seconds / 60)
    if strict:
        error_message = F.concat(F.lit("not a MM:SS duration: "), text)
        parsed = parsed.when(text.isNotNull(), F.raise_error(error_message))
    return parsed.cast("float")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize whitespace and apply a collation that ignores case, accents and Unicode form."""
    return F.collate(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")), "UNICODE_CI_AI")
