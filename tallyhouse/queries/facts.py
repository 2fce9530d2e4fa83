"""Loads and reports for the player-game fact table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import facts as jobs
from tallyhouse.operators import cumulative
from tallyhouse.plans import box_scores, facts, players, reports
from tallyhouse.plans.facts import FACT_QUARANTINE, FACTS, SUPERSEDED_LINES
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES, PLAYER_SEASONS, TEAMS
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.tables import Warehouse


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return GAME_DETAILS.read(spark, folder), GAMES.read(spark, folder)


def fact_game_details_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deduplicated, typed facts from raw box scores and headers, and return the table."""
    warehouse = Warehouse.scratch(spark)
    jobs.load(warehouse, *_read_inputs(spark, folder))
    return warehouse.table(FACTS).read()


def fact_load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, and reconcile all raw lines with counts and points by season and outcome."""
    warehouse = Warehouse.scratch(spark)
    jobs.load(warehouse, *_read_inputs(spark, folder))
    loaded, superseded, rejected = (
        warehouse.table(spec).read()
        for spec in (FACTS, SUPERSEDED_LINES, FACT_QUARANTINE)
    )
    return (
        rejected.selectExpr("season", "reason AS outcome", "pts")
        .union(superseded.selectExpr("season", "'superseded'", "pts"))
        .union(loaded.selectExpr("dim_season", "'fact'", "m_pts"))
        .groupBy("season", "outcome")
        .agg(F.count("*").alias("num_lines"), F.sum("pts").alias("total_points"))
    )


def fact_season_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest season twice on top of all other seasons, and summarise the table by season."""
    warehouse, (details, games) = Warehouse.scratch(spark), _read_inputs(spark, folder)
    table = warehouse.table(FACTS)
    latest_season = box_scores.get_latest_season(games)
    deduped_lines = facts.dedupe_lines(facts.join_game_headers(details, games))
    is_historical = F.isnull("season") | (F.col("season") < F.lit(latest_season))
    table.replace_table(facts.add_fact_columns(deduped_lines.filter(is_historical)))
    if latest_season is not None:
        jobs.load_season(warehouse, details, games, latest_season)
        jobs.load_season(warehouse, details, games, latest_season)
    return facts.summarise_seasons(table.read())


def facts_with_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact to every matching row in the team dimension."""
    game_facts = facts.build_game_facts(*_read_inputs(spark, folder))
    return reports.facts_with_teams(game_facts, TEAMS.read(spark, folder))


def absence_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rank player names by the fraction of their games in which they were not with the team."""
    return reports.absence_rate(
        facts.build_game_facts(*_read_inputs(spark, folder), reports.ABSENCE_COLUMNS)
    )


def absence_rate_home_away(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`absence_rate` and total points separately for home and away games."""
    columns = [*reports.ABSENCE_COLUMNS, *reports.VENUE_COLUMNS]
    return reports.absence_rate_home_away(
        facts.build_game_facts(*_read_inputs(spark, folder), columns)
    )


def fact_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by player and team, by player and season, by team and overall, in one result."""
    return facts.rollups(*_read_inputs(spark, folder))


def facts_by_scoring_class(
    spark: SparkSession, folder: str, season: int = players.LATEST_SEASON
) -> DataFrame:
    """Aggregate fact counts and points by the player's SCD Type 2 state at game time."""
    intervals = players.build_state_intervals(
        PLAYER_SEASONS.read(spark, folder), season
    )
    return facts.aggregate_by_player_state(*_read_inputs(spark, folder), intervals)


def player_team_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the start and end dates of each player's team stints from their games."""
    return facts.compute_team_stints(*_read_inputs(spark, folder))


def player_history_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest cumulative snapshot by player ID, avoiding name collisions and variants."""
    layout = replace(players.STATISTICS_LAYOUT, keys=("player_id",))
    averages, season_bounds = materialize_with_metrics(
        facts.compute_season_averages(*_read_inputs(spark, folder)),
        first=F.min("season"),
        last=F.max("season"),
    )
    snapshot = cumulative.build_snapshot(
        averages, layout, season_bounds["first"] or 0, season_bounds["last"] or 0
    )
    return players.with_status(snapshot).select(
        "player_id",
        "season_stats",
        "scoring_class",
        "year_since_last_season",
        "current_season",
    )
