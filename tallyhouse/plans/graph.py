"""The ``vertices`` and ``edges`` tables: games, teams and players as a property graph."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import sorted_distinct, sorted_union
from tallyhouse.functions.columns import all_not_null, any_of, descending_order
from tallyhouse.functions.json_text import is_well_formed_json
from tallyhouse.functions.numbers import sum_of_known
from tallyhouse.operators import graph
from tallyhouse.operators.constraints import is_invalid_enum_value, add_rejection_reason
from tallyhouse.operators.facts import dedupe
from tallyhouse.operators.graph import (
    EDGE_KEY,
    PARSED_PROPERTIES_COLUMN,
    VERTEX_KEY,
    Endpoint,
)
from tallyhouse.operators.key_filters import prefilter_by_keys, semi_join_on_keys
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans import box_scores
from tallyhouse.plans.box_scores import APPEARANCE_KEY
from tallyhouse.sources.inputs import GAME_DETAILS, STAGED_EDGES
from tallyhouse.sources.tables import TOMBSTONE_COLUMN, Table, TableSpec

# Allowed vertex and edge labels.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("play_against", "shares_team", "plays_in", "plays_on")
PAIR_EDGE_TYPES = ("play_against", "shares_team")

# Property names and SQL types for each vertex and edge type.
GAME_PROPERTIES = {"pts_home": "int", "pts_away": "int", "winning_team": "bigint"}
PLAYER_PROPERTIES = {
    "player_name": "string",
    "number_of_games": "bigint",
    "total_points": "bigint",
    "teams": "array<bigint>",
}
TEAM_PROPERTIES = {
    "abbreviation": "string",
    "nickname": "string",
    "city": "string",
    "arena": "string",
    "year_found": "int",
}
PLAYS_IN_PROPERTIES = {
    "start_position": "string",
    "pts": "int",
    "team_id": "bigint",
    "team_abbreviation": "string",
}
PLAYS_ON_PROPERTIES = {"num_games": "bigint", "first_date": "date", "last_date": "date"}
PAIR_PROPERTIES = {
    "num_games": "bigint",
    "subject_points": "bigint",
    "object_points": "bigint",
}

# A JSON object with duplicate keys is not a valid VARIANT, so its parsed properties are null.
_PARSED_PROPERTIES_EXPRS = {PARSED_PROPERTIES_COLUMN: "try_parse_json(properties)"}

VERTICES = TableSpec(
    "vertices",
    {"identifier": "string", "type": "string", "properties": "string"},
    key=VERTEX_KEY,
    labels={"type": VERTEX_TYPES},
    partition_by="type",
    revised_by=VERTEX_KEY,
    internal={PARSED_PROPERTIES_COLUMN: "variant"},
    computed=_PARSED_PROPERTIES_EXPRS,
    lookup_by="identifier",
)

# Number of games with non-null points for each endpoint; null for edges loaded from a feed.
# Used to decide whether a points total becomes null after a game is retracted from it.
_SCORED_GAME_COUNT_COLUMNS = {"subject_known": "bigint", "object_known": "bigint"}

# ``plays_in`` edges store the source row's player name as a tiebreaker against later versions.
EDGES = TableSpec(
    "edges",
    STAGED_EDGES.columns,
    key=EDGE_KEY,
    labels={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
    partition_by="edge_type",
    revised_by=EDGE_KEY,
    internal={
        PARSED_PROPERTIES_COLUMN: "variant",
        "player_name": "string",
        **_SCORED_GAME_COUNT_COLUMNS,
        TOMBSTONE_COLUMN: "boolean",
    },
    computed=_PARSED_PROPERTIES_EXPRS,
)

PAIR_EDGE_CHANGES = TableSpec(
    "pair_edge_changes",
    {
        "subject_identifier": "string",
        "object_identifier": "string",
        "edge_type": "string",
        "action": "string",
        **PAIR_PROPERTIES,
        "season": "int",
    },
    partition_by="season",
    internal=_SCORED_GAME_COUNT_COLUMNS,
)

PLAYS_IN_QUARANTINE = TableSpec(
    "plays_in_quarantine", {**GAME_DETAILS.columns, "reason": "string"}
)

STAGED_EDGE_QUARANTINE = TableSpec(
    "staged_edges_quarantine",
    {**EDGES.columns, "copies": "bigint", "verdict": "string", "batch": "string"},
    partition_by="batch",
)

# Keeps game weights positive even if the data contains a mistyped season far in the future.
_MIN_RECENCY_WEIGHT = 1e-12

# In order: the event, the member, the group that identifies teammates, and the measure to sum.
_COOCCURRENCE_COLUMNS = ("game_id", "player_id", "team_abbreviation", "pts")

# Key columns of a pair edge, mapped to the SQL expressions that derive them.
PAIR_KEY = {
    "subject_identifier": "string(subject_id)",
    "object_identifier": "string(object_id)",
    "edge_type": "if(same_group, 'shares_team', 'play_against')",
}

_GAME = Endpoint("game_id", "game")
_TEAM = Endpoint("team_id", "team")
_PLAYER = Endpoint("player_id", "player")


def read_with_parsed_properties(
    table: Table, types: Iterable[str] | None = None
) -> DataFrame:
    """Read vertices or edges with their parsed properties, optionally filtered by type."""
    return table.read(types, internal=True).selectExpr(
        *table.spec.columns, PARSED_PROPERTIES_COLUMN
    )


def has_endpoint_types(subject_type: str, object_type: str) -> Column:
    """Return a predicate matching edges with the given subject and object vertex types."""
    return (F.col("subject_type") == subject_type) & (
        F.col("object_type") == object_type
    )


def build_game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game. The winner is the visitor unless ``home_team_wins`` is 1."""
    home_won = F.col("home_team_wins") == 1
    winner = F.when(home_won, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    games_with_winner = games.withColumn("winning_team", winner)
    return graph.vertices_from_rows(games_with_winner, _GAME, GAME_PROPERTIES)


def build_team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team, keeping its first row in descending property order."""
    renamed = teams.withColumnRenamed("yearfounded", "year_found")
    dedupe_order = descending_order(TEAM_PROPERTIES)
    return graph.vertices_from_dimension(renamed, _TEAM, TEAM_PROPERTIES, dedupe_order)


def player_vertices(details: DataFrame) -> DataFrame:
    """Build one vertex per player, aggregating all raw box score lines, including duplicates."""
    aggregates = {
        "player_name": F.max("player_name"),
        "number_of_games": F.count("*"),
        "total_points": F.sum("pts"),
        "teams": sorted_distinct("team_id"),
    }
    return graph.vertices_from_aggregate(details, _PLAYER, aggregates)


def merge_team_vertices(stored: DataFrame, teams: DataFrame) -> DataFrame:
    """Build vertices for ``teams``, deduplicating their rows against the ``stored`` properties."""
    existing_teams = graph.with_properties(stored, TEAM_PROPERTIES).select(
        F.col("identifier").cast("bigint").alias("team_id"), *TEAM_PROPERTIES
    )
    incoming_teams = teams.withColumnRenamed("yearfounded", "year_found")
    return build_team_vertices(
        incoming_teams.unionByName(
            semi_join_on_keys(existing_teams, teams, ["team_id"])
        )
    )


def merge_player_vertices(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the ``stored`` totals to the :func:`player_vertices` of an incremental batch."""
    new, old = (
        graph.with_properties(df, PLAYER_PROPERTIES).alias(name)
        for name, df in {
            "new": deltas,
            "old": prefilter_by_keys(stored, deltas, VERTEX_KEY),
        }.items()
    )
    combiners = {
        "player_name": F.greatest,
        "number_of_games": sum_of_known,
        "total_points": sum_of_known,
        "teams": sorted_union,
    }
    totals = new.join(old, list(VERTEX_KEY), "left").select(
        F.col("identifier").alias(_PLAYER.column),
        *(
            combine(f"old.{name}", f"new.{name}").alias(name)
            for name, combine in combiners.items()
        ),
    )
    return graph.vertices_from_rows(totals, _PLAYER, PLAYER_PROPERTIES)


def build_all_vertices(
    games: DataFrame, teams: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the union of the game, team and player vertices."""
    return (
        build_game_vertices(games)
        .union(build_team_vertices(teams))
        .union(player_vertices(details))
    )


def build_plays_in_edges(details: DataFrame) -> DataFrame:
    """Build an edge from each player to each game whose box score lists them."""
    dedupe_order = box_scores.get_line_dedupe_order(PLAYS_IN_PROPERTIES)
    lines = details.withColumn("subject_known", F.isnotnull("pts").cast("bigint"))
    extra_columns = ["player_name", "subject_known"]
    return graph.build_participation_edges(
        lines,
        _PLAYER,
        _GAME,
        "plays_in",
        PLAYS_IN_PROPERTIES,
        dedupe_order,
        extra_columns,
    )


def get_null_key_lines(details: DataFrame) -> DataFrame:
    """Return the box score lines rejected for a null player or game ID, with a ``reason``."""
    return details.filter(~all_not_null(APPEARANCE_KEY)).withColumn(
        "reason", F.lit("null_key")
    )


def edges_to_appearances(plays_in: DataFrame) -> DataFrame:
    """Convert stored :func:`build_plays_in_edges` output back to deduplicated appearances.

    Only the key and the columns used for deduplication ordering are returned.
    """
    lines = graph.with_properties(
        plays_in.filter(F.isnotnull("subject_known")), PLAYS_IN_PROPERTIES
    )
    return lines.selectExpr(
        "try_cast(subject_identifier AS bigint) AS player_id",
        "try_cast(object_identifier AS bigint) AS game_id",
        "player_name",
        *PLAYS_IN_PROPERTIES,
    )


def merge_appearances(stored: DataFrame, details: DataFrame) -> DataFrame:
    """Union incoming lines with :func:`edges_to_appearances` output and deduplicate.

    ``is_new`` flags the rows that came from the incoming lines.
    """
    incoming = details.filter(all_not_null(APPEARANCE_KEY)).selectExpr(
        *stored.columns, "true AS is_new"
    )
    dedupe_order = [
        *box_scores.get_line_dedupe_order(PLAYS_IN_PROPERTIES),
        F.asc("is_new"),
    ]
    return dedupe(
        incoming.union(stored.selectExpr("*", "false")), APPEARANCE_KEY, dedupe_order
    )


def build_plays_on_edges(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build an edge from each player to each of their teams, with game count and date range."""
    player_team_stats = (
        box_scores.build_appearances(details)
        .filter(F.isnotnull("team_id"))
        .join(games, "game_id", "left")
        .groupBy("player_id", "team_id")
        .agg(
            F.count("*").alias("num_games"),
            F.min("game_date_est").alias("first_date"),
            F.max("game_date_est").alias("last_date"),
        )
    )
    return graph.edges_from_rows(
        player_team_stats, _PLAYER, _TEAM, F.lit("plays_on"), PLAYS_ON_PROPERTIES
    )


def build_player_pairs(details: DataFrame) -> DataFrame:
    """Aggregate shared games and points per player pair, separately as teammates and opponents."""
    with bounded_tasks(details):
        return graph.build_cooccurrence_edges(
            box_scores.build_appearances(details),
            *_COOCCURRENCE_COLUMNS,
            side="team_id",
        )


def compute_pair_totals(details: DataFrame, names_differ: bool = False) -> DataFrame:
    """Aggregate player pairs using the edge table's naming, with properties as separate columns.

    With ``names_differ``, a game counts only if the two players have different non-null names in it.
    """
    distinct_on = ["player_name"] if names_differ else []
    with bounded_tasks(details):
        appearances = box_scores.build_appearances(details, *distinct_on)
        return _aggregate_pairs(appearances, distinct_on, side="team_id")


def compute_pair_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute deltas to :func:`compute_pair_totals` from replacing all appearances of some games."""

    def with_sign(appearances: DataFrame, sign: int) -> DataFrame:
        return appearances.select(
            F.struct("game_id", F.lit(sign).alias("sign")).alias("game_id"),
            *_COOCCURRENCE_COLUMNS[1:],
        )

    deltas = _aggregate_pairs(
        with_sign(before, -1).union(with_sign(after, 1)), weight="game_id.sign"
    )
    return deltas.filter(
        any_of(
            F.col(name) != 0 for name in (*PAIR_PROPERTIES, *_SCORED_GAME_COUNT_COLUMNS)
        )
    )


def _aggregate_pairs(
    appearances: DataFrame,
    distinct_on: Sequence[str] = (),
    weight: str = "1",
    side: str | None = None,
) -> DataFrame:
    key_exprs = [f"{sql} AS {name}" for name, sql in PAIR_KEY.items()]
    return graph.build_cooccurrence_edges(
        appearances, *_COOCCURRENCE_COLUMNS, distinct_on, key_exprs, weight, side
    ).selectExpr(
        *PAIR_KEY,
        "num_events AS num_games",
        "subject_total AS subject_points",
        "object_total AS object_points",
        *_SCORED_GAME_COUNT_COLUMNS,
    )


def pair_edges(totals: DataFrame) -> DataFrame:
    """Convert :func:`compute_pair_totals` or :func:`merge_pair_totals` output to edges.

    Pairs with zero games are marked as tombstones.
    """
    endpoints = Endpoint("subject_identifier", "player"), Endpoint(
        "object_identifier", "player"
    )
    flagged_totals = totals.withColumn(TOMBSTONE_COLUMN, F.col("num_games") == 0)
    extra_columns = [*_SCORED_GAME_COUNT_COLUMNS, TOMBSTONE_COLUMN]
    return graph.edges_from_rows(
        flagged_totals, *endpoints, F.col("edge_type"), PAIR_PROPERTIES, extra_columns
    )


def merge_pair_totals(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add stored totals to incremental :func:`compute_pair_totals`, with the upsert ``action``.

    ``stored`` must include the internal columns. ``deltas`` is read three times. Stored edges for
    other pairs are not shuffled.
    """
    edges = graph.with_properties(
        stored.filter(has_endpoint_types("player", "player")), PAIR_PROPERTIES
    )
    old = edges.select(
        *PAIR_KEY, F.struct(*PAIR_PROPERTIES, *_SCORED_GAME_COUNT_COLUMNS).alias("old")
    )
    totals = {"num_games": sum_of_known("old.num_games", "num_games")}
    for points_col, count_col in zip(
        ("subject_points", "object_points"), _SCORED_GAME_COUNT_COLUMNS, strict=True
    ):
        old_count = F.coalesce(
            f"old.{count_col}", F.isnotnull(f"old.{points_col}").cast("bigint")
        )
        totals[count_col] = old_count + F.col(count_col)
        totals[points_col] = F.when(
            totals[count_col] > 0, sum_of_known(f"old.{points_col}", points_col)
        )
    action = F.when(F.isnull("old"), "inserted").otherwise("updated")
    joined = deltas.join(
        prefilter_by_keys(old, deltas, list(PAIR_KEY)), list(PAIR_KEY), "left"
    )
    return joined.withColumns({**totals, "action": action}).drop("old")


def validate_staged_edges(staged: DataFrame) -> DataFrame:
    """Deduplicate and validate staged edges, adding a ``copies`` count and a ``verdict``.

    The verdict is the first failed check among ``null_key``, ``bad_label``, ``bad_json`` and
    ``repeated_key``, or ``loaded`` if all checks pass.
    """
    distinct_edges = staged.groupBy(*EDGES.columns).agg(F.count("*").alias("copies"))
    rejection_rules = {
        "bad_label": any_of(
            is_invalid_enum_value(name, labels) for name, labels in EDGES.labels.items()
        ),
        "bad_json": ~is_well_formed_json("properties"),
    }
    verdict = F.coalesce("reason", F.lit("loaded"))
    return (
        add_rejection_reason(distinct_edges, EDGE_KEY, rejection_rules)
        .withColumn("verdict", verdict)
        .drop("reason")
    )


def build_teammate_memberships(appearances: DataFrame) -> DataFrame:
    """Build memberships that group teammates by game and team abbreviation."""
    group_key = F.when(
        F.isnotnull("team_abbreviation"), F.struct("game_id", "team_abbreviation")
    )
    return appearances.select(
        F.col("player_id").alias("node"), group_key.alias("group")
    )


def get_primary_teams(appearances: DataFrame) -> DataFrame:
    """Map each player (``node``) to the team they appeared for most often (``region``)."""
    appearance_counts = (
        appearances.filter(F.isnotnull("team_id"))
        .groupBy("player_id", "team_id")
        .count()
    )
    primary_teams = dedupe(
        appearance_counts, ["player_id"], [F.desc("count"), F.asc("team_id")]
    )
    return primary_teams.selectExpr("player_id AS node", "team_id AS region")


def build_team_season_memberships(
    appearances: DataFrame,
    games: DataFrame,
    decay: float = 0.5,
    opponent_weight: float = 0.75,
) -> DataFrame:
    """Build weighted memberships linking players to the team-seasons they played for or against.

    A game's weight is multiplied by ``decay`` for each season of age; a null season is treated as
    the earliest. Opponents are included because players mostly move between teams that play each
    other.
    """
    first_season, last_season = games.agg(F.min("season"), F.max("season")).first()
    seasons_ago = float(last_season or 0) - F.coalesce(
        "season", F.lit(first_season or 0)
    )
    recency_weight = F.greatest(
        F.pow(F.lit(decay), seasons_ago), F.lit(_MIN_RECENCY_WEIGHT)
    )
    opponent_sql = """CASE team_id
        WHEN home_team_id THEN visitor_team_id WHEN visitor_team_id THEN home_team_id END"""
    team_shares = appearances.join(games, "game_id", "left").select(
        F.col("player_id").alias("node"),
        "season",
        F.stack(
            F.lit(2),
            "team_id",
            F.lit(1.0),
            F.expr(opponent_sql),
            F.lit(opponent_weight),
        ).alias("team", "share"),
    )
    group_key = F.when(F.isnotnull("team"), F.struct("team", "season"))
    weight = F.sum(F.col("share") * recency_weight)
    return team_shares.groupBy("node", group_key.alias("group")).agg(
        weight.alias("weight")
    )
