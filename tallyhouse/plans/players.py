"""The cumulative ``players`` table and the SCD Type 2 player dimensions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import cumulative, scd
from tallyhouse.sources.inputs import PLAYER_ATTRIBUTES, PLAYER_SEASONS
from tallyhouse.sources.tables import TOMBSTONE_COLUMN, TableSpec

# Default season range for player history. Jobs can override it.
FIRST_SEASON = 1996
LATEST_SEASON = 2022

# Points per game that a player must exceed for each scoring class.
SCORING_THRESHOLDS = {"star": 20, "good": 15, "average": 10}
LOWEST_CLASS = "bad"
SCORING_CLASSES = (*SCORING_THRESHOLDS, LOWEST_CLASS)

CAREER_LAYOUT = cumulative.CumulativeLayout(
    keys=("player_name",),
    attributes=PLAYER_ATTRIBUTES,
    measures=("gp", "pts", "reb", "ast"),
    period="season",
    history="season_stats",
    as_of="current_season",
)

STATISTICS_LAYOUT = replace(CAREER_LAYOUT, attributes=())

STATE_LAYOUT = scd.Scd2Layout(
    keys=("player_name",),
    tracked=("scoring_class", "is_active"),
    period="current_season",
    start="start_season",
    end="end_season",
    as_of="current_season",
)

ATTRIBUTE_LAYOUT = replace(
    STATE_LAYOUT, tracked=("height", "college", "country"), period="season"
)

_CAREER_COLUMNS = {
    "player_name": "string",
    **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
    "season_stats": "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>",
}
_STATE_COLUMNS = {
    "player_name": "string",
    "scoring_class": "string",
    "is_active": "boolean",
}
_INTERVAL_COLUMNS = {
    "start_season": "int",
    "end_season": "int",
    "current_season": "int",
}

PLAYERS = TableSpec(
    "players",
    {
        **_CAREER_COLUMNS,
        "scoring_class": "string",
        "year_since_last_season": "int",
        "current_season": "int",
        "is_active": "boolean",
    },
    key=("player_name", "current_season"),
    labels={"scoring_class": SCORING_CLASSES},
    partition_by="current_season",
    bucket_by="player_name",
    lookup_by="player_name",
    revised_by=("player_name",),
)

# The table's original schema, without the scoring class, recency and activity columns.
NARROW_PLAYERS = replace(
    PLAYERS, columns={**_CAREER_COLUMNS, "current_season": "int"}, labels={}
)

# Early-arriving season rows, buffered until their season is loaded.
HELD_SEASONS = TableSpec("held_seasons", PLAYER_SEASONS.columns)

# A stored interval's ``current_season`` is the version that wrote it.
OPEN_PARTITION = "open"
_CLOSED_PARTITION_PREFIX = "closed_by_"

PLAYERS_SCD = TableSpec(
    "players_scd",
    {**_STATE_COLUMNS, **_INTERVAL_COLUMNS},
    key=("player_name", "start_season"),
    labels={"scoring_class": SCORING_CLASSES},
    partition_by="standing",
    partition_sql=f"if(end_season = current_season, '{OPEN_PARTITION}', "
    f"'{_CLOSED_PARTITION_PREFIX}' || current_season)",
    revised_by=("player_name",),
    internal={TOMBSTONE_COLUMN: "boolean"},
)

PLAYER_ATTRIBUTES_SCD = TableSpec(
    "player_attributes_scd",
    {
        "player_name": "string",
        **dict.fromkeys(ATTRIBUTE_LAYOUT.tracked, "string"),
        **_INTERVAL_COLUMNS,
    },
    key=PLAYERS_SCD.key,
    partition_by=PLAYERS_SCD.partition_by,
    partition_sql=PLAYERS_SCD.partition_sql,
)


def get_closed_partition(season: int) -> str:
    """Return the partition name for SCD intervals closed by the given season's version."""
    return f"{_CLOSED_PARTITION_PREFIX}{season}"


def with_status(careers: DataFrame) -> DataFrame:
    """Add scoring class, seasons since last active and ``is_active`` from each player's history."""
    classified = cumulative.classify_tiers(
        careers,
        CAREER_LAYOUT,
        "pts",
        SCORING_THRESHOLDS,
        LOWEST_CLASS,
        name="scoring_class",
    )
    return cumulative.add_recency(
        classified, CAREER_LAYOUT, name="year_since_last_season"
    )


def snapshot(
    seasons: DataFrame, season: int, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Build one season's ``players`` snapshot, equivalent to loading every season up to it."""
    return with_status(
        cumulative.build_snapshot(seasons, CAREER_LAYOUT, first_season, season)
    )


def build_next_snapshot(
    previous: DataFrame, seasons: DataFrame, season: int, hashed: bool = False
) -> DataFrame:
    """Build one season's ``players`` snapshot incrementally from the previous snapshot."""
    return with_status(
        cumulative.advance_snapshot(previous, seasons, CAREER_LAYOUT, season, hashed)
    )


def build_all_snapshots(
    seasons: DataFrame, last_season: int, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Backfill all ``players`` snapshots through ``last_season``, in tasks of bounded size."""
    return with_status(
        cumulative.backfill_snapshots(seasons, CAREER_LAYOUT, first_season, last_season)
    )


def build_changed_snapshots(
    careers: DataFrame, last_season: int, first_season: int
) -> DataFrame:
    """Rebuild ``players`` rows changed by :func:`cumulative.merge_rows`, through ``last_season``."""
    layout = replace(CAREER_LAYOUT, attributes=(*PLAYER_ATTRIBUTES, "first_changed"))
    source_rows = cumulative.reconstruct_source_rows(careers, layout)
    snapshots = cumulative.backfill_snapshots(
        source_rows, layout, first_season, last_season
    )
    return with_status(snapshots.filter("current_season >= first_changed"))


def build_states(
    seasons: DataFrame, last_season: int, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Return each player's scoring class and activity flag in every season's snapshot."""
    snapshots = cumulative.backfill_snapshots(
        seasons, STATISTICS_LAYOUT, first_season, last_season
    )
    return with_status(snapshots).select(
        *STATE_LAYOUT.keys, STATE_LAYOUT.period, *STATE_LAYOUT.tracked
    )


def build_state_intervals(
    seasons: DataFrame, as_of: int, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Build the ``players_scd`` rows as of the given season."""
    return scd.backfill_scd2(
        build_states(seasons, as_of, first_season), STATE_LAYOUT, as_of
    )


def get_attribute_rows(
    seasons: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Return each player's tracked attributes for every season played, without duplicates."""
    in_range = seasons.filter(F.col("season") >= first_season)
    return in_range.select(
        *ATTRIBUTE_LAYOUT.keys, ATTRIBUTE_LAYOUT.period, *ATTRIBUTE_LAYOUT.tracked
    ).distinct()


def count_class_transitions(player_states: DataFrame) -> DataFrame:
    """Count players by season and state transition (scoring class and activity)."""
    transitions = scd.add_change_flags(player_states, STATE_LAYOUT).selectExpr(
        "current_season AS season",
        "previous_scoring_class AS from_class",
        "previous_is_active AS from_active",
        "scoring_class AS to_class",
        "is_active AS to_active",
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("num_players")
    )
