"""Build, query and validate JSON string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Matches text whose string literals are double-quoted and have no unescaped control characters.
_STANDARD_STRINGS = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrtu])*+")*+\z"""


def json_object(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_field(document: ColumnOrName, name: str) -> Column:
    """Extract a top-level field as a string, or return null if it is missing or null."""
    return F.get_json_object(document, f"$['{name}']")


def is_well_formed_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one RFC 8259 JSON value. Return null for null input.

    Spark's parsers ignore anything after the first value. Parsing the text both as an array's only
    element and as an object's value rules out trailing content. The parsers also accept single
    quotes and unescaped control characters, so a regex rejects those.
    """
    text = as_column(text)
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    is_single_value = array_length.eqNullSafe(1) & keys.isNotNull()
    return F.when(text.isNotNull(), text.rlike(_STANDARD_STRINGS) & is_single_value)
