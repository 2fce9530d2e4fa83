"""Deduplication rules and transformations for raw box-score lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, descending_order
from tallyhouse.operators.facts import dedupe
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import GAME_DETAILS

LINE_KEY = ("game_id", "team_id", "player_id")
APPEARANCE_KEY = ("player_id", "game_id")

# Keep the duplicate with the most points. The other columns break ties deterministically.
_RANKING_COLUMNS = ("pts", *(name for name in GAME_DETAILS.columns if name != "pts"))

CANDIDATE_KEYS = {
    "game": ("game_id",),
    "team": ("team_id",),
    "player": ("player_id",),
    "game_team": ("game_id", "team_id"),
    "team_player": ("team_id", "player_id"),
    "game_team_player": LINE_KEY,
}


def get_line_dedupe_order(
    required_columns: Iterable[str] = _RANKING_COLUMNS,
) -> list[Column]:
    """Return the prefix of the deduplication sort order that determines ``required_columns``.

    Later tie-breakers could only choose between duplicates that match on all required columns.
    Pruning them avoids reading, sorting and shuffling them.
    """
    return descending_order(
        _RANKING_COLUMNS[: max(map(_RANKING_COLUMNS.index, required_columns)) + 1]
    )


def build_appearances(details: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to one row per player and game, with its team, points and ``extra_columns``."""
    required_columns = ("team_id", "team_abbreviation", "pts", *extra_columns)
    lines = details.filter(all_not_null(APPEARANCE_KEY)).select(
        *APPEARANCE_KEY, *required_columns
    )
    return dedupe(lines, APPEARANCE_KEY, get_line_dedupe_order(required_columns))


def get_latest_season(games: DataFrame) -> int | None:
    """Return the latest season that has a game."""
    return games.agg(F.max("season")).first()[0]


def get_game_results(games: DataFrame) -> DataFrame:
    """Return each decided game's ``winner`` and ``loser`` as structs of season and team."""
    home, visitor = (
        F.struct("season", F.col(team_col).alias("team_id"))
        for team_col in ("home_team_id", "visitor_team_id")
    )
    home_won = F.col("home_team_wins") == 1
    return games.filter(
        "season IS NOT NULL AND home_team_id != visitor_team_id AND home_team_wins IN (0, 1)"
    ).select(
        F.when(home_won, home).otherwise(visitor).alias("winner"),
        F.when(home_won, visitor).otherwise(home).alias("loser"),
    )


def reconcile_scores(games: DataFrame, details: DataFrame) -> DataFrame:
    """Compare each game's header score with its box-score totals and report a ``status``."""
    team_scores = (
        details.filter(all_not_null(LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(F.coalesce(F.max("pts"), F.lit(0)).alias("pts"))
        .groupBy("game_id", "team_id")
        .agg(F.sum("pts").alias("pts"))
    )

    def get_team_score(team_col: str) -> Column:
        return F.max(F.when(F.col("team_id") == F.col(team_col), F.col("pts")))

    game_scores = (
        skew_join(team_scores, games, ["game_id"], "left")
        .groupBy("game_id")
        .agg(
            get_team_score("home_team_id").alias("box_home"),
            get_team_score("visitor_team_id").alias("box_away"),
            F.lit(True).alias("has_details"),
        )
        .join(games.withColumn("has_header", F.lit(True)), "game_id", "full")
    )
    status = (
        F.when(F.isnull("has_header"), "no_header")
        .when(F.isnull("has_details"), "no_details")
        .when(F.expr("pts_home = box_home AND pts_away = box_away"), "match")
        .otherwise("mismatch")
    )
    return game_scores.select(
        "game_id",
        "pts_home",
        "pts_away",
        "box_home",
        "box_away",
        status.alias("status"),
    )
