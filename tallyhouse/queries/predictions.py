"""Machine learning queries. Predictions are returned alongside the actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import ONE_DAY
from tallyhouse.models import archetypes, home_win, identity, next_season, user_return
from tallyhouse.plans import facts, players, requests
from tallyhouse.plans.players import LATEST_SEASON
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES, PLAYER_SEASONS, WEB_EVENTS
from tallyhouse.sources.scratch import materialize


def user_return_model(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 1, 24)
) -> DataFrame:
    """Predict each known user's probability of being active in the week after ``cutoff``.

    The ``returned`` column holds the actual outcome.
    """
    events = WEB_EVENTS.read(spark, folder)
    predictions = user_return.predict_return_probabilities(
        materialize(requests.datelists(events, cutoff))
    )
    horizon_hits = requests.hits(
        events, cutoff + ONE_DAY, cutoff + user_return.HORIZON_DAYS * ONE_DAY
    )
    returning_users = horizon_hits.selectExpr(
        "string(user_id) AS user_id", "true AS returned"
    ).distinct()
    return predictions.join(returning_users, "user_id", "left").fillna(
        False, "returned"
    )


def next_season_points_model(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Predict scoring average and class in ``season`` for players who scored the season before."""
    seasons = PLAYER_SEASONS.read(spark, folder)
    predictions = next_season.forecast_points(players.snapshot(seasons, season - 1))
    actuals = seasons.filter(F.col("season") == season).selectExpr(
        "player_name", "pts AS actual_pts"
    )
    return predictions.join(actuals.distinct(), "player_name", "left")


def home_win_model(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Predict the home win probability of each game in a season from both teams' prior form."""
    return home_win.predict_home_win_probabilities(GAMES.read(spark, folder), season)


def player_archetypes(spark: SparkSession, folder: str, types: int = 4) -> DataFrame:
    """Cluster player seasons by points, rebounds and assists. Higher-numbered types score more."""
    feature_columns = ("pts", "reb", "ast")
    seasons = PLAYER_SEASONS.read(spark, folder).filter(all_not_null(feature_columns))
    features = seasons.select("player_name", "season", *feature_columns).distinct()
    return archetypes.assign_archetypes(features, feature_columns, types).drop(
        *feature_columns
    )


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each player name and season in ``player_seasons`` to a box-score player ID."""
    columns = [
        "dim_player_id",
        "dim_player_name",
        "dim_season",
        "m_pts",
        "m_reb",
        "m_ast",
    ]
    game_facts = facts.build_game_facts(
        GAME_DETAILS.read(spark, folder), GAMES.read(spark, folder), columns
    )
    return identity.link_seasons(PLAYER_SEASONS.read(spark, folder), game_facts)
