"""Loads, repairs and audits for the SCD Type 2 player dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import dimensions as jobs
from tallyhouse.operators import scd
from tallyhouse.plans import players
from tallyhouse.plans.players import (
    LATEST_SEASON,
    PLAYER_ATTRIBUTES_SCD,
    PLAYERS_SCD,
    STATE_LAYOUT,
)
from tallyhouse.sources.inputs import PLAYER_SEASONS
from tallyhouse.sources.tables import Warehouse


def players_scd_backfill_load(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON - 1
) -> DataFrame:
    """Backfill SCD intervals for scoring class and active status from the yearly snapshots."""
    warehouse = Warehouse.scratch(spark)
    seasons = PLAYER_SEASONS.read(spark, folder)
    jobs.backfill_states(warehouse, players.build_states(seasons, season), season)
    return jobs.version(warehouse.table(PLAYERS_SCD), season)


def players_scd_season_merge(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Backfill through the prior season, merge this season's snapshot, and return the new version."""
    warehouse = Warehouse.scratch(spark)
    seasons = PLAYER_SEASONS.read(spark, folder)
    jobs.backfill_states(
        warehouse, players.build_states(seasons, season - 1), season - 1
    )
    jobs.merge_states(warehouse, players.snapshot(seasons, season), season)
    return jobs.version(warehouse.table(PLAYERS_SCD), season)


def player_attribute_scd(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Backfill the height, college and country SCD through the prior season, then merge ``season``."""
    warehouse = Warehouse.scratch(spark)
    seasons = PLAYER_SEASONS.read(spark, folder)
    jobs.backfill_attributes(warehouse, seasons, season - 1)
    jobs.merge_attributes(warehouse, seasons, season)
    return jobs.version(warehouse.table(PLAYER_ATTRIBUTES_SCD), season)


def scd_late_season_repair(
    spark: SparkSession,
    folder: str,
    late_season: int = 2020,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Repair a dimension that was loaded before ``late_season`` arrived, and return the changes."""
    warehouse = Warehouse.scratch(spark)
    seasons = PLAYER_SEASONS.read(spark, folder)
    on_time_seasons = seasons.filter(F.col("season") != late_season)
    jobs.backfill_states(
        warehouse, players.build_states(on_time_seasons, season), season
    )
    return jobs.repair_states(warehouse, seasons, late_season, season)


def _read_player_states(spark: SparkSession, folder: str, season: int) -> DataFrame:
    return players.build_states(PLAYER_SEASONS.read(spark, folder), season)


def scd_change_streaks(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Return each player's seasons with a state change indicator and a streak ID."""
    return scd.add_streak_ids(_read_player_states(spark, folder, season), STATE_LAYOUT)


def scd_state_spans(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Return the first and last season for each player and distinct state."""
    return scd.compute_state_spans(
        _read_player_states(spark, folder, season), STATE_LAYOUT
    )


def scd_overlap_audit(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Find overlapping state spans, which would make a point-in-time lookup ambiguous."""
    overlaps = scd.find_overlapping_intervals(
        scd_state_spans(spark, folder, season), STATE_LAYOUT
    )
    return overlaps.withColumnRenamed("shared_periods", "shared_seasons")


def scd_change_labels(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Label each interval as historical, unchanged, changed or new after merging a season."""
    seasons = PLAYER_SEASONS.read(spark, folder)
    prior_intervals = players.build_state_intervals(seasons, season - 1)
    return scd.compute_scd2_changes(
        prior_intervals, players.snapshot(seasons, season), STATE_LAYOUT, season
    )


def scoring_class_transitions(
    spark: SparkSession, folder: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Count the players who debut, change scoring class, retire or return in each season."""
    return players.count_class_transitions(_read_player_states(spark, folder, season))
