"""Standard reports as DataFrame transformations over stored tables or rows computed on the fly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bits import to_binary_string
from tallyhouse.operators import activity, cumulative, facts, graph
from tallyhouse.plans.players import CAREER_LAYOUT

# The fact columns that the two absence reports read.
ABSENCE_COLUMNS = ("dim_player_name", "dim_not_with_team")
VENUE_COLUMNS = ("dim_is_playing_at_home", "m_pts")

_ABSENCE_COLUMN_RENAMES = {
    "num_rows": "num_games",
    "total_m_pts": "total_points",
    "num_flagged": "bailed_num",
    "flag_rate": "bailed_pct",
}


def player_growth_ranking(snapshot: DataFrame) -> DataFrame:
    """Rank players by scoring growth from their first season to their latest."""
    return cumulative.rank_by_growth(snapshot, CAREER_LAYOUT, "pts")


def facts_with_teams(game_facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Join each fact to every matching row of the team dimension."""
    return facts.join_dimension(game_facts, teams, "dim_team_id", "team_id")


def absence_rate(game_facts: DataFrame) -> DataFrame:
    """Rank player names by the fraction of games in which they were not with the team."""
    name_col, flag_col = ABSENCE_COLUMNS
    return facts.flag_rate(game_facts, [name_col], flag_col).withColumnsRenamed(
        _ABSENCE_COLUMN_RENAMES
    )


def absence_rate_home_away(game_facts: DataFrame) -> DataFrame:
    """Compute :func:`absence_rate` and total points separately for home and away games."""
    (name_col, flag_col), (venue_col, points_col) = ABSENCE_COLUMNS, VENUE_COLUMNS
    rates = facts.compute_flag_rate_by_segment(
        game_facts, [name_col], venue_col, flag_col, points_col
    )
    return rates.withColumnsRenamed(_ABSENCE_COLUMN_RENAMES)


def best_game_points(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum single-game points per player name, in descending order."""
    return graph.max_edge_number(vertices, edges, "player_name", "pts")


def player_neighbor_report(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every player-to-player edge with the subject's career ratio of games to points."""
    report = graph.build_neighbor_report(
        vertices,
        edges,
        object_type="player",
        label="player_name",
        ratio=("number_of_games", "total_points"),
        edge_props=("subject_points", "num_games"),
    )
    return report.withColumnRenamed("ratio", "games_per_point")


def user_activity_bitmask(snapshot: DataFrame, day: date) -> DataFrame:
    """Build each user's 32-bit month-to-date activity masks, with and without the snapshot ``day``."""
    masks = activity.add_activity_bitmask(snapshot, day.day)
    masks = activity.add_activity_bitmask(
        masks, day.day, include_as_of=False, name="prior_days_mask"
    )
    return masks.select(
        "user_id",
        "activity_mask",
        to_binary_string("activity_mask").alias("activity_bits"),
        "prior_days_mask",
        (F.col("activity_mask") > 0).alias("is_monthly_active"),
    )
