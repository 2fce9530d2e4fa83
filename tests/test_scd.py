"""Test SCD Type 2 operators with nulls, gaps and recurring states."""

import itertools
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.operators import scd
from tests.builders import create_df
from tests.comparison import collect_sorted_rows

DIMENSION_SPEC = scd.Scd2Layout(("name",), ("state",), "year")
SCHEMA = "name string, year int, state string"

timelines = st.dictionaries(
    st.tuples(st.sampled_from("abcd"), st.integers(1, 5)),
    st.sampled_from([None, "", "x"]),
    min_size=8,
)


def create_timeline_df(spark, timeline):
    return create_df(spark, SCHEMA, *((*key, state) for key, state in timeline.items()))


@pytest.fixture
def rows(spark):
    states = {
        "returns": {1: "A", 2: "B", 3: "A"},
        "null": {1: "A", 2: None, 3: None},
        "gap": {1: "A", 3: "A"},
        "gone": {1: "A", 2: "A"},
        "late": {3: "A"},
    }
    timeline = {
        (name, year): state for name in states for year, state in states[name].items()
    }
    return create_timeline_df(spark, timeline)


def test_streak_id_increments_on_state_changes_and_gaps(rows):
    streaks = collect_sorted_rows(
        scd.add_streak_ids(rows, DIMENSION_SPEC).filter("year = 3"),
        "name",
        "streak_identifier",
    )
    assert dict(streaks) == {"returns": 2, "null": 1, "gap": 1, "late": 0}


def test_merge_assigns_change_type_to_every_interval(rows):
    changes_df = scd.compute_scd2_changes(
        scd.backfill_scd2(rows, DIMENSION_SPEC, 2), rows, DIMENSION_SPEC, 3
    )
    assert collect_sorted_rows(changes_df) == [
        ("gap", "A", 1, 1, "historical"),
        ("gap", "A", 3, 3, "new"),
        ("gone", "A", 1, 2, "historical"),
        ("late", "A", 3, 3, "new"),
        ("null", None, 2, 3, "unchanged"),
        ("null", "A", 1, 1, "historical"),
        ("returns", "A", 1, 1, "historical"),
        ("returns", "A", 3, 3, "changed"),
        ("returns", "B", 2, 2, "changed"),
    ]


def test_spans_overlap_when_state_recurs(rows):
    overlaps_df = scd.find_overlapping_intervals(
        scd.compute_state_spans(rows, DIMENSION_SPEC), DIMENSION_SPEC
    )
    assert collect_sorted_rows(overlaps_df) == [("returns", 1, 3, 2, 2, 1)]


@given(timelines)
def test_incremental_load_matches_backfill_and_reconstructs_source(spark, timeline):
    source_df = create_timeline_df(spark, timeline)
    incremental_df = scd.advance_scd2(
        scd.backfill_scd2(source_df, DIMENSION_SPEC, 4), source_df, DIMENSION_SPEC, 5
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        scd.backfill_scd2(source_df, DIMENSION_SPEC, 5)
    )
    assert collect_sorted_rows(
        scd.join_state_as_of(
            source_df.drop("state"), incremental_df, DIMENSION_SPEC, "year"
        )
    ) == collect_sorted_rows(source_df)


@given(timelines, timelines)
def test_applying_diff_produces_target_dimension_and_is_idempotent(
    spark, before, after
):
    old_df = scd.backfill_scd2(create_timeline_df(spark, before), DIMENSION_SPEC, 5)
    new_df = scd.backfill_scd2(create_timeline_df(spark, after), DIMENSION_SPEC, 5)
    diff_df = scd.diff_intervals(old_df, new_df, DIMENSION_SPEC)
    updated_df = scd.apply_interval_diff(old_df, diff_df, DIMENSION_SPEC, 5)
    assert (
        collect_sorted_rows(updated_df)
        == collect_sorted_rows(new_df)
        == collect_sorted_rows(
            scd.apply_interval_diff(updated_df, diff_df, DIMENSION_SPEC, 5)
        )
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 2), st.integers(1, 6), st.integers(1, 3)), min_size=15
    )
)
def test_stints_match_python_reference(spark, samples):
    entries = [(player, date(2023, 1, day), team) for player, day, team in samples]
    expected = []
    for player, player_entries in itertools.groupby(
        sorted(set(entries)), key=lambda entry: entry[0]
    ):
        stints = [
            list(stint)
            for _, stint in itertools.groupby(
                player_entries, key=lambda entry: entry[2]
            )
        ]
        expected += [
            (
                player,
                number,
                stint[0][2],
                stint[0][1],
                stint[-1][1],
                len(stint),
                number == len(stints),
            )
            for number, stint in enumerate(stints, 1)
        ]
    df = create_df(spark, "who int, day date, team int", *entries)
    assert collect_sorted_rows(scd.compute_stints(df, "who", "team", "day")) == expected
