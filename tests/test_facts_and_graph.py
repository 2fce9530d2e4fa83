"""Tests for the fact table and property graph against hand-computed results for two games."""

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import graph as operators
from tallyhouse.operators.facts import dedupe
from tallyhouse.plans.box_scores import LINE_KEY, get_line_dedupe_order
from tallyhouse.plans.facts import FACTS, build_game_facts
from tallyhouse.queries import audits, facts, graph
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES
from tests.builders import create_df, write_inputs
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def two_games(tmp_path_factory):
    def make_records(columns, *rows):
        return [dict(zip(columns.split(), row, strict=True)) for row in rows]

    tables = {
        "games": make_records(
            "game_id game_date_est season home_team_id visitor_team_id home_team_wins",
            (100, date(2023, 1, 1), 2022, 1, 2, 1),
            (101, date(2023, 1, 2), 2022, 2, 1, None),
        ),
        "teams": make_records(
            "team_id abbreviation", (1, "AAA"), (1, "AAA"), (2, "BBB")
        ),
        "game_details": make_records(
            "game_id team_id team_abbreviation player_id player_name comment_text minutes_text pts",
            (100, 1, "AAA", 10, "Ada", None, "30:30", 9),
            (100, 1, "AAA", 10, "Ada", None, "30:30", 9),
            (100, 1, "AAA", 11, "Ben", "DNP - rest", None, None),
            (100, 2, "BBB", 12, "Cy", None, "12:15", 0),
            (101, 1, "AAA", 10, "Ada", None, "40:00", 30),
            (101, 2, "BBB", 12, "Cy", "NWT - travel", None, None),
        ),
    }
    return write_inputs(tmp_path_factory.mktemp("two_games"), tables)


def test_facts_are_deduplicated_and_typed(spark, two_games):
    facts_df = facts.fact_game_details_load(spark, two_games)
    assert dict(facts_df.dtypes) == FACTS.columns
    columns = (
        "dim_player_id",
        "m_minutes",
        "dim_is_playing_at_home",
        "dim_did_not_play",
    )
    assert collect_sorted_rows(facts_df, *columns) == [
        (10, 30.5, True, False),
        (10, 40.0, False, False),
        (11, None, True, True),
        (12, None, True, False),
        (12, 12.25, False, False),
    ]


def test_duplicate_team_row_causes_join_fan_out(spark, two_games):
    assert facts.facts_with_teams(spark, two_games).count() == 8


def test_winner_defaults_to_visitor_unless_home_win_is_recorded(spark, two_games):
    assert collect_sorted_rows(
        graph.game_vertices_load(spark, two_games), "winning_team"
    ) == [(1,), (1,)]


def test_player_vertex_totals_include_duplicate_rows(spark, two_games):
    vertices_df = graph.player_vertices_load(spark, two_games)
    totals = collect_sorted_rows(
        vertices_df, "player_name", "number_of_games", "total_points"
    )
    assert totals == [("Ada", 3, 48), ("Ben", 1, None), ("Cy", 2, 0)]


def test_best_game_differs_between_string_and_numeric_ordering(spark, two_games):
    as_text = graph.best_game_points_as_text(spark, two_games).collect()
    as_numbers = graph.best_game_points(spark, two_games).collect()
    assert as_text == [("Ben", None), ("Ada", "9"), ("Cy", "0")]
    assert as_numbers == [("Ben", None), ("Ada", 30), ("Cy", 0)]


def test_edges_point_from_larger_to_smaller_id(spark, two_games):
    assert collect_sorted_rows(graph.player_neighbor_report(spark, two_games)) == [
        ("11", "10", "shares_team", "Ben", None, None, "1"),
        ("12", "10", "play_against", "Cy", 2.0, "0", "2"),
        ("12", "11", "play_against", "Cy", 2.0, "0", "1"),
    ]


def test_cooccurrence_edges_require_distinct_on_columns_to_differ(spark):
    rows = enumerate(["Ada", "Ada", None, "Ben"])
    members_df = create_df(spark, "id int, name string", *rows).selectExpr(
        "*", "1 AS game", "0 AS pts"
    )
    edges_df = operators.build_cooccurrence_edges(
        members_df.withColumn("team", F.lit("A")),
        "game",
        "id",
        "team",
        "pts",
        distinct_on=["name"],
    )
    assert collect_sorted_rows(edges_df, "subject_id", "object_id") == [(3, 0), (3, 1)]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (facts.absence_rate, "bailed_pct"),
        (facts.absence_rate_home_away, "bailed_pct"),
        (audits.number_duplicate_details, "row_num"),
    ],
)
def test_reports_are_sorted_descending(spark, awkward_inputs, query, column):
    values = [row[column] for row in query(spark, awkward_inputs).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=True)


def test_deduplication_is_order_independent_and_idempotent(spark, awkward_inputs):
    details_df = GAME_DETAILS.read(spark, awkward_inputs)
    deduped_df = dedupe(details_df, LINE_KEY, get_line_dedupe_order())
    reordered_deduped_df = dedupe(
        details_df.orderBy(F.rand(1)).repartition(3), LINE_KEY, get_line_dedupe_order()
    )
    assert (
        collect_sorted_rows(deduped_df)
        == collect_sorted_rows(reordered_deduped_df)
        == collect_sorted_rows(dedupe(deduped_df, LINE_KEY, get_line_dedupe_order()))
    )


@pytest.mark.parametrize(
    "column", ["dim_season", "dim_did_not_play", "m_minutes", "m_pts", "m_pf"]
)
def test_column_pruned_facts_match_full_build(spark, awkward_inputs, column):
    inputs = GAME_DETAILS.read(spark, awkward_inputs), GAMES.read(spark, awkward_inputs)
    assert collect_sorted_rows(
        build_game_facts(*inputs, [column])
    ) == collect_sorted_rows(build_game_facts(*inputs), column)
