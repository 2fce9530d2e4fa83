"""Tests for schema enforcement, key constraints, rejection reasons and upserts."""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.operators.constraints import (
    conform_to_schema,
    key_violations,
    add_rejection_reason,
    upsert,
)
from tests.builders import create_df
from tests.comparison import collect_sorted_rows

SCHEMA = "id int, name string, score int"


def test_columns_are_resolved_by_name_and_cast(spark):
    df = create_df(
        spark, "extra int, pair struct<b:int,a:int>, id bigint", (0, (2, 1), 2**60 + 1)
    )
    conformed_df = conform_to_schema(df, "id string, pair struct<a:double,b:int>")
    assert collect_sorted_rows(conformed_df) == [(str(2**60 + 1), (1.0, 2))]


def test_missing_columns_and_unsafe_casts_are_rejected(spark):
    df = create_df(spark, "id string", ("1",))
    with pytest.raises(SchemaMismatchError, match="name, score"):
        conform_to_schema(df, SCHEMA)
    with pytest.raises(AnalysisException):
        conform_to_schema(df, "id int")


def test_key_violations_flags_null_duplicate_and_existing_keys(spark):
    batch_df = create_df(spark, "id int", (None,), (1,), (1,), (2,), (3,))
    assert collect_sorted_rows(
        key_violations(batch_df, ["id"], create_df(spark, "id int", (2,), (None,)))
    ) == [
        (None, 1, True, False, False),
        (1, 2, False, True, False),
        (2, 1, False, False, True),
    ]


def test_duplicate_key_check_ignores_invalid_rows(spark):
    df = create_df(
        spark, "id int, score int", (None, -1), (1, -1), (1, 5), (2, 5), (2, 5)
    )
    assert collect_sorted_rows(
        add_rejection_reason(df, ["id"], {"negative": F.col("score") < 0})
    ) == [
        (None, -1, "null_key"),
        (1, -1, "negative"),
        (1, 5, None),
        (2, 5, "repeated_key"),
        (2, 5, "repeated_key"),
    ]


@pytest.fixture
def target(spark):
    return create_df(spark, SCHEMA, (1, "kept", 1), (2, "old", 2))


@pytest.fixture
def source(spark):
    return create_df(spark, SCHEMA, (2, "new", None), (3, "added", 3))


def test_upsert_overwrites_with_nulls_and_is_idempotent(target, source):
    merged_df = upsert(target, source, ["id"])
    assert collect_sorted_rows(merged_df) == [
        (1, "kept", 1),
        (2, "new", None),
        (3, "added", 3),
    ]
    assert collect_sorted_rows(
        upsert(merged_df, source, ["id"])
    ) == collect_sorted_rows(merged_df)


def test_upsert_updates_only_specified_columns(target, source):
    merged_df = upsert(target, source, ["id"], update_cols=["score"])
    assert collect_sorted_rows(merged_df) == [
        (1, "kept", 1),
        (2, "old", None),
        (3, "added", 3),
    ]


def test_upsert_rejects_duplicate_source_keys(target, source):
    with pytest.raises(SparkRuntimeException, match="repeats the key"):
        upsert(target, source.union(source), ["id"]).collect()
