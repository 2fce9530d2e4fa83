"""Tests for date lists, activity bitmasks and metric arrays against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.columns import to_ddl
from tallyhouse.operators import activity, metric_arrays
from tallyhouse.sources.inputs import STORED_METRICS
from tests.builders import create_df
from tests.comparison import collect_sorted_rows


def january(day):
    return date(2023, 1, day)


@pytest.fixture
def events(spark):
    visits = [(1, 1), (1, 1), (1, 30), (1, 31), (2, 31), (3, 3), (None, 3)]
    rows = [(user, datetime(2023, 1, day, 23, 59)) for user, day in visits]
    return create_df(
        spark,
        "user int, at timestamp_ntz",
        *rows,
        (4, datetime(2022, 12, 31)),
        (5, None)
    )


@pytest.fixture
def snapshot(events):
    return activity.build_datelists(
        activity.get_daily_active_users(events, "user", "at"), january(31)
    )


def collect_activity_masks(snapshot, **options):
    return dict(
        collect_sorted_rows(
            activity.add_activity_bitmask(snapshot, **options),
            "user_id",
            "activity_mask",
        )
    )


def test_latest_day_is_most_significant_bit(snapshot):
    assert collect_activity_masks(snapshot) == {
        "1": 3221225474,
        "2": 2147483648,
        "3": 8,
        "4": 0,
    }
    assert collect_activity_masks(snapshot, days=32)["4"] == 1


def test_excluding_as_of_date_shifts_bitmask(snapshot):
    assert collect_activity_masks(snapshot, include_as_of=False) == {
        "1": 2147483652,
        "2": 0,
        "3": 16,
        "4": 0,
    }


def test_activity_flags_match_activity_calendar(snapshot):
    flags_df = activity.add_activity_flags(
        activity.add_activity_bitmask(snapshot), {"weekly": 7}
    )
    assert collect_sorted_rows(
        flags_df, "user_id", "active_days_7", "is_weekly_active"
    ) == [
        ("1", 2, True),
        ("2", 1, True),
        ("3", 0, False),
        ("4", 0, False),
    ]
    calendar_df = activity.build_activity_calendar(snapshot, january(25), january(31))
    active_days_df = calendar_df.groupBy("user_id").agg(F.count_if("is_active"))
    assert collect_sorted_rows(active_days_df) == collect_sorted_rows(
        flags_df, "user_id", "active_days_7"
    )


def test_incremental_update_matches_full_rebuild(events, snapshot):
    previous_df = activity.build_datelists(
        activity.get_daily_active_users(events, "user", "at"), january(30)
    )
    today_df = activity.get_daily_active_users(events, "user", "at", january(31))
    assert collect_sorted_rows(
        activity.advance_datelists(previous_df, today_df, january(31))
    ) == collect_sorted_rows(snapshot)


def compute_metric_arrays(spark, events, days, pad=True):
    arrays_df = create_df(spark, to_ddl(STORED_METRICS.columns))
    for day in map(january, days):
        daily_df = metric_arrays.count_daily_hits(events, "user", "at", day)
        arrays_df = metric_arrays.upsert_daily_metric(
            arrays_df, daily_df, "hits", "num_hits", day, pad
        )
    return dict(collect_sorted_rows(arrays_df, "user_id", "metric_array"))


@pytest.mark.parametrize("days", [[1, 2, 3], [1, 2, 3, 3], [1, 3], [1, 3, 2]])
def test_metric_array_is_indexed_by_day(spark, events, days):
    assert compute_metric_arrays(spark, events, days) == {1: [2, 0, 0], 3: [0, 0, 1]}


def test_unpadded_array_starts_at_first_visit(spark, events):
    assert compute_metric_arrays(spark, events, [1, 2, 3], pad=False) == {
        1: [2, 0, 0],
        3: [1],
    }


def test_pack_unpack_round_trip(events):
    daily_df = metric_arrays.count_daily_hits(events, "user", "at")
    unpacked_df = metric_arrays.unpack_metric_arrays(
        metric_arrays.pack_metric_arrays(daily_df, {"hits": "num_hits"})
    )
    actual = collect_sorted_rows(
        unpacked_df.filter("metric_value > 0"), "user_id", "metric_date", "metric_value"
    )
    assert actual == collect_sorted_rows(daily_df)
