"""Small test corpora. All text is synthetic, including the noise and irregular whitespace."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

_SYLLABLES = "ba de fi go ku lé mo nu pa ri sö ta".split()
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_packed _text _words block cluster component_id copies copy draw edits fingerprint host key "
    "kept length n_words outline path payload rank row rule salt serial site size stratum target "
    "training tree verdict weight collapsed positives runs score shard task tile a.b `"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text with twelve words per sentence."""
    words = random.Random(seed).choices(VOCABULARY, k=num_words)
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " Two\tWORDS\n",
    "É é ß İ \U0001f600 no\u00a0break em\u2003space \u0301 nul\0 sep\x1cchar",
    "it's  <|endoftext|> 12,345\r\n\r\n  end ",
    "x" * 5_000,
    generate_prose(0, 30_000),
]

# (doc_id, text, source) rows covering edge-case texts, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_DOCS = [
    *((i - 3, text, ["a", "B", None][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(2**62, generate_prose(1, 60), "a")] * 3,
    (2**62, generate_prose(2, 60), "B"),
    (None, generate_prose(3, 60), "é"),
    (None, None, None),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    extra_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame with conflicting columns added."""
    return add_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", *rows)
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (page_id, url, html) DataFrame with conflicting columns added."""
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", *rows)
    )


# (vec_id, embedding, label) rows that are excluded from every search.
INVALID_VECTORS = [
    (None, [1.0, 2.0], 0),
    (-100, None, 0),
    (-200, [1.0, None], 0),
    (-300, [1.0, math.nan], 1),
    (-400, [-math.inf, 1.0], 1),
]


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: str = "float"
) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame with conflicting columns added."""
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return add_conflicting_columns(create_df(spark, schema, *rows))
