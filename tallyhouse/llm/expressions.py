"""Text and URL column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def numeric_array_literal(values: Iterable[float], sql_type: str) -> Column:
    """Build a constant array of one or more numbers, passed to Spark as a single literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{sql_type}>")


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if the URL has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)
