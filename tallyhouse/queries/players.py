"""Queries that load the cumulative ``players`` table and analyze its history arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import players as jobs
from tallyhouse.operators import cumulative
from tallyhouse.plans import players, reports
from tallyhouse.plans.players import (
    CAREER_LAYOUT,
    FIRST_SEASON,
    LATEST_SEASON,
    NARROW_PLAYERS,
    PLAYERS,
)
from tallyhouse.sources.inputs import PLAYER_SEASONS
from tallyhouse.sources.tables import Warehouse

REPORT_SEASON = 2001


def players_season_load(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Load an empty table incrementally, one season per run, and return the final snapshot."""
    warehouse = Warehouse.scratch_for_steps(spark, PLAYER_SEASONS, folder)
    jobs.catch_up(warehouse, PLAYER_SEASONS.read(spark, folder), season)
    return warehouse.table(PLAYERS).snapshot(season)


def players_backfill_load(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Backfill all season snapshots in a single job and return the table."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill(warehouse, PLAYER_SEASONS.read(spark, folder), season)
    return warehouse.table(PLAYERS).read()


def players_table_rebuild(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Write the table with the narrow schema, migrate it to the current schema, and return it."""
    warehouse = Warehouse.scratch(spark)
    seasons = PLAYER_SEASONS.read(spark, folder)
    narrow_snapshots = cumulative.backfill_snapshots(
        seasons, CAREER_LAYOUT, FIRST_SEASON, season, "latest"
    )
    warehouse.table(NARROW_PLAYERS).replace_table(narrow_snapshots)
    jobs.widen(warehouse)
    warehouse.discard_superseded()
    return warehouse.table(PLAYERS).read()


def players_load_restart(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Simulate recovery from a failed load and return the four snapshots ending at ``season``.

    The load is interrupted after the third snapshot is staged but before it is published. It then
    resumes from the last completed season.
    """
    warehouse = Warehouse.scratch_for_steps(spark, PLAYER_SEASONS, folder)
    table = warehouse.table(PLAYERS)
    seasons = PLAYER_SEASONS.read(spark, folder)
    start_season = season - 3
    failed_season = season - 1
    jobs.bootstrap(warehouse, seasons, start_season - 1)
    jobs.catch_up(warehouse, seasons, failed_season - 1)
    table.stage(
        players.build_next_snapshot(
            table.snapshot(failed_season - 1), seasons, failed_season
        ),
        [failed_season],
    )
    jobs.catch_up(warehouse, seasons, season)
    return table.read(range(start_season, season + 1))


def _build_snapshot(spark: SparkSession, folder: str, season: int) -> DataFrame:
    return players.snapshot(PLAYER_SEASONS.read(spark, folder), season)


def players_snapshot_at(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Backfill all season snapshots and read the partition for ``season``."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill(warehouse, PLAYER_SEASONS.read(spark, folder), LATEST_SEASON)
    return cumulative.get_snapshot(
        warehouse.table(PLAYERS).read(), CAREER_LAYOUT.as_of, season
    )


def player_season_spine(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Return one row per player and season since their debut, including inactive seasons."""
    seasons = PLAYER_SEASONS.read(spark, folder)
    return cumulative.build_entity_period_spine(
        seasons, CAREER_LAYOUT, FIRST_SEASON, season
    )


def player_static_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per player with the maximum value of each attribute across all seasons."""
    return cumulative.get_static_attributes(
        PLAYER_SEASONS.read(spark, folder), CAREER_LAYOUT
    )


def player_history_explode(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Explode a snapshot's history arrays into a position and struct per player and season."""
    return cumulative.explode_history(
        _build_snapshot(spark, folder, season), CAREER_LAYOUT
    )


def player_history_flatten(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Flatten a snapshot's history arrays back into season rows."""
    return cumulative.flatten_history(
        _build_snapshot(spark, folder, season), CAREER_LAYOUT
    )


def player_history_endpoints(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Return each player's first and latest scoring average."""
    return cumulative.get_first_and_latest_values(
        _build_snapshot(spark, folder, season), CAREER_LAYOUT, "pts"
    )


def player_growth_ranking(
    spark: SparkSession, folder: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Rank players by scoring growth from their first season to their latest."""
    return reports.player_growth_ranking(_build_snapshot(spark, folder, season))
