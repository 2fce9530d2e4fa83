"""Tests for cumulative dimensions: a worked example and incremental/backfill equivalence."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators import cumulative
from tests.builders import create_df
from tests.comparison import collect_sorted_rows

CUMULATIVE_SPEC = cumulative.CumulativeLayout(("name",), ("club",), ("pts",), "year")
SCHEMA = "name string, year int, club string, pts float"
TIERS = {"star": 20, "good": 15, "average": 10}


@pytest.fixture
def seasons(spark):
    return create_df(
        spark,
        SCHEMA,
        ("Ada", 1, "Wolves", 0.0),
        ("Ada", 2, "Bears", 21.0),
        ("Ada", 2, "Bears", 21.0),
        ("Ada", 4, None, 22.0),
        ("Ben", 1, None, 20.0),
        ("Ben", 2, None, 15.0),
        ("Ben", 3, "Owls", 10.0),
        ("Cy", 4, None, None),
        ("Di", 3, "Owls", 16.0),
        ("Di", 4, "Owls", 18.0),
    )


@pytest.fixture
def snapshot(seasons):
    return cumulative.build_snapshot(seasons, CUMULATIVE_SPEC, 1, 4)


def test_inactive_entity_keeps_tier_and_increments_periods_idle(seasons):
    snapshots_df = cumulative.backfill_snapshots(seasons, CUMULATIVE_SPEC, 1, 4)
    tiers_df = cumulative.classify_tiers(
        snapshots_df, CUMULATIVE_SPEC, "pts", TIERS, "bad"
    )
    assert collect_sorted_rows(
        cumulative.add_recency(tiers_df, CUMULATIVE_SPEC),
        "name",
        "as_of",
        "tier",
        "periods_idle",
    ) == [
        ("Ada", 1, "bad", 0),
        ("Ada", 2, "star", 0),
        ("Ada", 3, "star", 1),
        ("Ada", 4, "star", 0),
        ("Ben", 1, "good", 0),
        ("Ben", 2, "average", 0),
        ("Ben", 3, "bad", 0),
        ("Ben", 4, "bad", 1),
        ("Cy", 4, "bad", 0),
        ("Di", 3, "good", 0),
        ("Di", 4, "good", 0),
    ]


@pytest.mark.parametrize(
    ("rule", "clubs"),
    [("greatest", ["Wolves"] * 4), ("latest", ["Wolves", *["Bears"] * 3])],
)
def test_backfill_applies_attribute_rule(seasons, rule, clubs):
    snapshots_df = cumulative.backfill_snapshots(
        seasons, CUMULATIVE_SPEC, 1, 4, rule
    ).filter("name = 'Ada'")
    assert collect_sorted_rows(snapshots_df, "as_of", "club") == list(
        enumerate(clubs, 1)
    )


def test_snapshot_can_be_filtered_to_one_entity(seasons):
    snapshots_df = cumulative.backfill_snapshots(seasons, CUMULATIVE_SPEC, 1, 4)
    actual_df = cumulative.get_snapshot(
        snapshots_df, "as_of", 3, F.col("name") == "Ada"
    )
    assert collect_sorted_rows(actual_df, "history") == [([(1, 0.0), (2, 21.0)],)]


def test_growth_ranks_nulls_first_and_treats_zero_baseline_as_one(snapshot):
    ranking = cumulative.rank_by_growth(snapshot, CUMULATIVE_SPEC, "pts").collect()
    assert ranking == [("Cy", None), ("Ada", 22.0), ("Di", 1.125), ("Ben", 0.5)]


def test_flatten_history_recovers_distinct_input_rows(seasons, snapshot):
    expected = collect_sorted_rows(seasons.distinct(), "name", "year", "pts")
    assert (
        collect_sorted_rows(cumulative.flatten_history(snapshot, CUMULATIVE_SPEC))
        == expected
    )


def test_history_positions_are_contiguous_across_missing_periods(snapshot):
    exploded_df = cumulative.explode_history(snapshot, CUMULATIVE_SPEC).filter(
        "name = 'Ada'"
    )
    assert collect_sorted_rows(exploded_df, "position", "history.year") == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]


def test_spine_is_limited_to_period_range(seasons):
    spine_df = cumulative.build_entity_period_spine(seasons, CUMULATIVE_SPEC, 2, 3)
    assert collect_sorted_rows(spine_df) == [
        ("Ada", 2),
        ("Ada", 3),
        ("Ben", 2),
        ("Ben", 3),
        ("Di", 3),
    ]


@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abcd"), st.integers(0, 5)),
        st.tuples(
            st.sampled_from([None, "", "x", "y"]), st.sampled_from([None, 0.0, 1.5])
        ),
        min_size=6,
    )
)
def test_incremental_updates_match_backfill_and_full_rebuild(spark, values_by_key):
    df = create_df(
        spark, SCHEMA, *(key + values for key, values in values_by_key.items())
    )
    backfilled_df = cumulative.backfill_snapshots(df, CUMULATIVE_SPEC, 1, 4, "latest")
    incremental_df = backfilled_df.limit(0)
    snapshot_rows = []
    for year in range(1, 5):
        incremental_df = cumulative.advance_snapshot(
            incremental_df, df, CUMULATIVE_SPEC, year
        )
        snapshot_rows += collect_sorted_rows(
            incremental_df, "as_of", *CUMULATIVE_SPEC.columns
        )
    assert snapshot_rows == collect_sorted_rows(
        backfilled_df, "as_of", *CUMULATIVE_SPEC.columns
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        cumulative.build_snapshot(df, CUMULATIVE_SPEC, 1, 4)
    )
