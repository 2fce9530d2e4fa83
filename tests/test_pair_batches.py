"""Test that player pairs are pre-aggregated locally to minimize shuffled rows."""

from itertools import combinations

import pytest
from tallyhouse.queries import graph, graph_sql
from tests.builders import write_inputs
from tests.comparison import assert_matches_sql, shuffled_rows


def test_league_games_shuffle_one_partial_aggregate_per_pair(spark, tmp_path):
    games = [*combinations(range(6), 2), *combinations(range(6, 12), 2)]
    game_details = [
        {
            "game_id": game_id,
            "team_id": team_id,
            "team_abbreviation": f"team {team_id % 6}",
            "player_id": player_id,
            "player_name": f"player {player_id % 17}",
            "pts": game_id,
        }
        for game_id, team_ids in enumerate(games)
        for team_id in team_ids
        for player_id in range(4 * team_id, 4 * team_id + 4)
    ]
    folder = write_inputs(tmp_path / "leagues", {"game_details": game_details})
    pair_totals_df = graph.named_player_pairs(spark, folder)
    assert shuffled_rows(pair_totals_df) == len(games) + pair_totals_df.count()
    assert_matches_sql(pair_totals_df, graph_sql.NAMED_PAIRS, folder)
