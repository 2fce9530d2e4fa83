"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.functions import arrays, bits, json_text, numbers, text, times
from tests.awkward import INVALID_TIMES
from tests.builders import create_df


def evaluate(spark, sql_type, values, expression):
    df = create_df(spark, f"position int, x {sql_type}", *enumerate(values))
    return [value for _, value in sorted(df.select("position", expression).collect())]


def test_tier_thresholds_are_exclusive_and_null_is_lowest_tier(spark):
    label = numbers.tier("x", {"good": 15, "star": 20, "average": 10}, "bad")
    actual = evaluate(spark, "float", [20.5, 20.0, 15.0, 10.0, None], label)
    assert actual == ["star", "good", "average", "bad", "bad"]


def test_safe_divide_treats_zero_divisor_as_one(spark):
    ratio = numbers.safe_divide(F.lit(6), "x")
    assert evaluate(spark, "int", [4, 0, None], ratio) == [1.5, 6.0, None]


def test_contains_marker_is_case_sensitive_and_never_null(spark):
    actual = evaluate(
        spark, "string", ["a DNP b", "dnp", None], text.contains_marker("x", "DNP")
    )
    assert actual == [True, False, False]


def test_lenient_duration_parsing_returns_null_for_malformed_input(spark):
    durations = ["30:30", "0:90", None, "", "34", "12:xx", "1:2:3", "1:30\n"]
    actual = evaluate(
        spark, "string", durations, text.clock_to_minutes("x", strict=False)
    )
    assert actual == [30.5, 1.5, *[None] * 6]


def test_strict_duration_parsing_preserves_nulls_and_raises_on_malformed_input(spark):
    assert evaluate(spark, "string", ["12:15", None], text.clock_to_minutes("x")) == [
        12.25,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="not a MM:SS duration: 34"):
        evaluate(spark, "string", ["34"], text.clock_to_minutes("x"))


def test_normalize_name_ignores_case_accents_and_whitespace_variants(spark):
    names = ["Zoë Li", "ZOË  LI ", "zoe li", "Zoe Lu"]
    is_match = text.normalize_name("x") == text.normalize_name(F.lit("Zoe Li"))
    assert evaluate(spark, "string", names, is_match) == [True, True, True, False]


def test_invalid_timestamps_fail_validation_and_parse_to_null(spark):
    assert set(
        evaluate(spark, "string", INVALID_TIMES, times.is_valid_timestamp("x"))
    ) == {False}
    assert set(
        evaluate(spark, "string", INVALID_TIMES, times.parse_strict_timestamp("x"))
    ) == {None}


def test_timestamp_parsing_ignores_session_time_zone(spark):
    timestamps = ["2023-03-12 02:30:00", "2024-02-29 23:59:59.000001"]
    actual = evaluate(spark, "string", timestamps, times.parse_strict_timestamp("x"))
    assert actual == [datetime.fromisoformat(timestamp) for timestamp in timestamps]


def test_date_sequence_is_empty_when_end_precedes_start(spark):
    days = times.date_sequence(F.lit(date(2023, 1, 31)), "x")
    actual = evaluate(spark, "date", [date(2023, 2, 1), date(2023, 1, 1)], days)
    assert actual == [[date(2023, 1, 31), date(2023, 2, 1)], []]


def test_well_formed_json(spark):
    large_document = '["' + "a\\n" * 200_000 + '"' + ', "b"' * 100_000 + "]"
    documents = [
        "{}",
        " [1, 2]\n",
        "null",
        "1e5",
        '"it\'s"',
        '{"a": 1, "a": 2}',
        large_document,
    ]
    actual = evaluate(
        spark, "string", [*documents, None], json_text.is_well_formed_json("x")
    )
    assert actual == [*[True] * len(documents), None]


def test_malformed_json(spark):
    documents = [
        "",
        " ",
        "{",
        "{} x",
        "{}]",
        "1}",
        "1, 2",
        '1, "b": 2',
        "{'a': 1}",
        "{a: 1}",
    ]
    documents += ["[1,]", "NaN", "01", '"\\x"', '"\\\'"', '"a\nb"', "/* */ 1"]
    actual = evaluate(spark, "string", documents, json_text.is_well_formed_json("x"))
    assert dict(zip(documents, actual, strict=True)) == dict.fromkeys(documents, False)


def test_json_objects_keep_null_fields(spark):
    assert evaluate(spark, "int", [1, None], json_text.json_object(["x"])) == [
        '{"x":1}',
        '{"x":null}',
    ]


def test_set_array_element_zero_pads_and_preserves_other_elements(spark):
    input_arrays = [None, [], [1.0], [None, 2.0, 3.0, 4.0]]
    actual = evaluate(
        spark, "array<float>", input_arrays, arrays.set_array_element("x", 3, F.lit(9))
    )
    assert actual == [[0, 0, 9], [0, 0, 9], [1, 0, 9], [None, 2, 9, 4]]


def test_add_elementwise_uses_longer_array_length(spark):
    total = arrays.add_elementwise("x", F.lit([1.0, 1.0]).cast("array<float>"))
    actual = evaluate(spark, "array<float>", [None, [None, 2.0, None, 4.0]], total)
    assert actual == [[1, 1], [1, 3, None, 4]]


def test_bitmask_rejects_more_than_32_days(spark):
    with pytest.raises(ValueError, match="at most 32"):
        bits.dates_to_bitmask("dates", "last", 33)
