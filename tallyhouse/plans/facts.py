"""The ``fact_game_details`` table: one typed row per date, team and player.

Every raw line is routed to exactly one of three tables: facts, superseded lines (lower-ranked
duplicates from the same game) or quarantine. Late-arriving rows can therefore be merged without
rereading the raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, any_of
from tallyhouse.functions.text import is_clock
from tallyhouse.operators import facts, scd
from tallyhouse.operators.leaders import against_leaders
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans import players
from tallyhouse.plans.box_scores import get_line_dedupe_order
from tallyhouse.sources.inputs import BOX_SCORE_MEASURES, GAME_DETAILS, GAMES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TOMBSTONE_COLUMN, TableSpec

# Maps each absence reason to the marker that identifies it in a line's comment.
ABSENCE_MARKERS = {
    "did_not_play": "DNP",
    "did_not_dress": "DND",
    "not_with_team": "NWT",
}

HEADER_COLUMNS = ("game_id", "game_date_est", "season", "home_team_id")
SOURCE_KEY = ("game_date_est", "team_id", "player_id")

# A season runs from autumn to spring, and is named after the year in which it starts.
_JULY = 7

DATED_COLUMNS = {
    **GAME_DETAILS.columns,
    **{name: GAMES.columns[name] for name in HEADER_COLUMNS},
}

# Extra source columns stored with each fact so that its line can be reconstructed.
_SOURCE_COLUMNS = {
    name: DATED_COLUMNS[name]
    for name in (
        "game_id",
        "team_abbreviation",
        "comment_text",
        "minutes_text",
        "home_team_id",
    )
}

FACTS = TableSpec(
    "fact_game_details",
    {
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        **{f"dim_{name}": "boolean" for name in ABSENCE_MARKERS},
        "m_minutes": "float",
        **{f"m_{name}": "int" for name in BOX_SCORE_MEASURES},
    },
    key=("dim_game_date", "dim_team_id", "dim_player_id"),
    partition_by="dim_season",
    revised_by=("dim_game_date", "dim_team_id", "dim_player_id"),
    internal={**_SOURCE_COLUMNS, TOMBSTONE_COLUMN: "boolean"},
)

GAME_HEADERS = TableSpec(
    "game_headers", {name: GAMES.columns[name] for name in HEADER_COLUMNS}
)

SUPERSEDED_LINES = TableSpec(
    "superseded_lines",
    DATED_COLUMNS,
    partition_by="season",
    revised_by=SOURCE_KEY,
    internal={TOMBSTONE_COLUMN: "boolean"},
)

FACT_QUARANTINE = TableSpec(
    "fact_game_details_quarantine",
    {**GAME_DETAILS.columns, "reason": "string", "season": "int"},
    partition_by="season",
    internal={name: DATED_COLUMNS[name] for name in ("game_date_est", "home_team_id")},
)

UNPARSED_MINUTES = TableSpec(
    "unparsed_minutes",
    {"minutes_text": "string", "num_lines": "bigint", "season": "int"},
    partition_by="season",
)

GRAINS = {
    "player_team": ("dim_player_id", "dim_team_id"),
    "player_season": ("dim_player_id", "dim_season"),
    "team": ("dim_team_id",),
    "all": (),
}

LAYOUT = facts.FactLayout(
    dims=[
        name.removeprefix("dim_") for name in FACTS.columns if name.startswith("dim_")
    ],
    measures=[
        name.removeprefix("m_") for name in FACTS.columns if name.startswith("m_")
    ],
    markers={"comment_text": ABSENCE_MARKERS},
    durations={"minutes": "minutes_text"},
    derived={
        "game_date": "game_date_est",
        "is_playing_at_home": "team_id = home_team_id",
    },
)

# Maps each fact field to the source column that determines it, where their names differ.
_RANKING_COLUMN_BY_FIELD = {
    **dict.fromkeys(("game_date", "season", "is_playing_at_home"), "game_id"),
    **dict.fromkeys(ABSENCE_MARKERS, "comment_text"),
    "minutes": "minutes_text",
}


def build_game_facts(
    details: DataFrame, games: DataFrame, columns: Sequence[str] = tuple(FACTS.columns)
) -> DataFrame:
    """Build the fact table rows. Pass only the required ``columns`` to reduce the cost."""
    field_names = (column.partition("_")[2] for column in columns)
    order_by = get_line_dedupe_order(
        _RANKING_COLUMN_BY_FIELD.get(name, name) for name in field_names
    )
    headers = games.select(*HEADER_COLUMNS)
    game_facts = facts.build_fact(
        details, headers, "game_id", SOURCE_KEY, order_by, LAYOUT
    )
    return game_facts.selectExpr(*columns)


def get_games_on_same_dates(games: DataFrame, other_games: DataFrame) -> DataFrame:
    """Return the games that share a date with ``other_games``, as their line keys can collide."""
    # Safe to broadcast: there is at most one row per calendar day.
    dates = F.broadcast(
        other_games.select(F.col("game_date_est").alias("shared_date")).distinct()
    )
    return games.join(
        dates, F.col("game_date_est").eqNullSafe(F.col("shared_date")), "left_semi"
    )


def join_game_headers(details: DataFrame, games: DataFrame) -> DataFrame:
    """Left-join each line to its game header and add a ``has_header`` flag."""
    headers = games.select(*HEADER_COLUMNS, F.lit(True).alias("has_header"))
    return skew_join(details, headers, ["game_id"], "left").fillna(False, "has_header")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep the top-ranked line from :func:`join_game_headers` per date, team and player."""
    return facts.dedupe(
        lines.filter(all_not_null(SOURCE_KEY)), SOURCE_KEY, get_line_dedupe_order()
    )


def route_lines(lines: DataFrame, num_lines: int) -> DataFrame:
    """Add the target ``table_name`` to lines from :func:`join_game_headers`, ranking them once.

    Quarantined lines get the same ``reason`` as in :func:`get_rejected_lines`. ``num_lines`` is
    the row count of ``lines``, or an upper bound.
    """
    inferred_season = F.year("game_date_est") - (F.month("game_date_est") < _JULY).cast(
        "int"
    )
    ranked = against_leaders(
        lines,
        SOURCE_KEY,
        get_line_dedupe_order(),
        "game_id",
        inferred_season,
        num_lines,
    )
    table_name_expr = f"""CASE WHEN reason IS NOT NULL THEN '{FACT_QUARANTINE.name}'
        WHEN is_leader THEN '{FACTS.name}' ELSE '{SUPERSEDED_LINES.name}' END AS table_name"""
    with_reason = ranked.withColumn("reason", _rejection_reason("leader_game_id"))
    return with_reason.selectExpr(
        "* EXCEPT (is_leader, leader_game_id)", table_name_expr
    )


def _rejection_reason(top_game_id_col: str) -> Column:
    return (
        F.when(~F.col("has_header"), "no_header")
        .when(~all_not_null(SOURCE_KEY), "null_key")
        .when(F.col("game_id") != F.col(top_game_id_col), "other_game")
    )


def add_fact_columns(lines: DataFrame) -> DataFrame:
    """Add the fact columns, keeping the source columns, which include the table's internal ones."""
    return facts.select_fact_columns(lines, LAYOUT, also=lines.columns)


def facts_to_lines(stored_facts: DataFrame) -> DataFrame:
    """Reconstruct the source line of each stored fact, including its game header columns."""
    column_mapping = {name: name.partition("_")[2] for name in FACTS.columns}
    lines = stored_facts.withColumnsRenamed(
        column_mapping | {"dim_game_date": "game_date_est"}
    )
    return lines.selectExpr(*DATED_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines from :func:`join_game_headers`, with their ``season`` and ``reason``.

    The reason is ``no_header``, ``null_key``, or ``other_game`` if the player has a higher-ranked
    line for the same team in another game on that date. Duplicates from the same game as the
    top-ranked line are not rejected.
    """
    # Resolve conflicts between games by points, then game ID. Few keys span multiple games.
    conflicting_keys = materialize(
        lines.filter(all_not_null(SOURCE_KEY))
        .groupBy(*SOURCE_KEY, "game_id")
        .agg(F.max("pts").alias("pts"))
        .groupBy(*SOURCE_KEY)
        .agg(
            F.max(F.struct("pts", "game_id")).alias("best"), F.count("*").alias("games")
        )
        .filter("games > 1")
    )
    reason = _rejection_reason("best.game_id")
    with_reason = skew_join(lines, conflicting_keys, SOURCE_KEY, "left").withColumn(
        "reason", reason
    )
    return with_reason.filter(F.isnotnull("reason")).selectExpr(
        *FACT_QUARANTINE.columns
    )


def unparsed_minutes(lines: DataFrame) -> DataFrame:
    """Count lines per season for each ``minutes_text`` value that is not a valid duration."""
    malformed = lines.filter(~is_clock("minutes_text"))
    return malformed.groupBy("minutes_text", "season").agg(
        F.count("*").alias("num_lines")
    )


def summarise_seasons(stored_facts: DataFrame) -> DataFrame:
    """Compute the fact count, distinct player count, total points and date range per season."""
    return stored_facts.groupBy("dim_season").agg(
        F.count("*").alias("num_facts"),
        F.count_distinct("dim_player_id").alias("num_players"),
        F.sum("m_pts").alias("total_points"),
        F.min("dim_game_date").alias("first_date"),
        F.max("dim_game_date").alias("last_date"),
    )


def rollups(details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate fact counts, points, rebounds and absences at each grain in ``GRAINS``."""
    absence_columns = [f"dim_{name}" for name in ABSENCE_MARKERS]
    required_columns = [
        "dim_player_id",
        "dim_team_id",
        "dim_season",
        "m_pts",
        "m_reb",
        *absence_columns,
    ]
    aggregations = {
        "num_facts": F.count("*"),
        "total_points": F.sum("m_pts"),
        "total_rebounds": F.sum("m_reb"),
        "num_absent": F.count_if(any_of(map(F.col, absence_columns))),
    }
    return facts.compute_rollups(
        build_game_facts(details, games, required_columns), GRAINS, aggregations
    )


def aggregate_by_player_state(
    details: DataFrame, games: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Aggregate fact counts and points by season and the player's state as of that season.

    Facts are pre-aggregated by player name and season to avoid hot keys in the dimension join.
    """
    player_season_totals = (
        build_game_facts(details, games, ["dim_player_name", "dim_season", "m_pts"])
        .groupBy(F.col("dim_player_name").alias("player_name"), "dim_season")
        .agg(F.count("*").alias("num_facts"), F.sum("m_pts").alias("total_points"))
    )
    return (
        scd.join_state_as_of(
            player_season_totals, intervals, players.STATE_LAYOUT, "dim_season"
        )
        .groupBy("dim_season", *players.STATE_LAYOUT.tracked)
        .agg(
            F.sum("num_facts").alias("num_facts"),
            F.sum("total_points").alias("total_points"),
        )
    )


def compute_season_averages(details: DataFrame, games: DataFrame) -> DataFrame:
    """Compute games played and averages per player ID and season, from facts with known points."""
    game_facts = build_game_facts(
        details, games, ["dim_player_id", "dim_season", "m_pts", "m_reb", "m_ast"]
    )
    return (
        game_facts.filter(all_not_null(["m_pts", "dim_season"]))
        .groupBy(
            F.col("dim_player_id").alias("player_id"),
            F.col("dim_season").alias("season"),
        )
        .agg(
            F.count("*").cast("int").alias("gp"),
            *(F.avg(f"m_{name}").alias(name) for name in ("pts", "reb", "ast")),
        )
    )


def compute_team_stints(details: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each player's stints: runs of consecutive games with the same team."""
    lines = details.join(games, "game_id").filter(all_not_null(SOURCE_KEY))
    stints = scd.compute_stints(lines, "player_id", "team_id", "game_date_est")
    return stints.withColumnRenamed("num_entries", "num_games")
