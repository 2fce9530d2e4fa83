"""Loads and single-hop queries for the property graph of games, teams and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import graph as jobs
from tallyhouse.operators import graph as operators
from tallyhouse.operators.graph import with_properties
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans import box_scores, graph, reports
from tallyhouse.plans.graph import EDGES, VERTICES
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES, STAGED_EDGES, TEAMS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse


def game_vertices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one vertex per game, and return them with the score and winner as columns."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_game_vertices(warehouse, GAMES.read(spark, folder))
    vertices = graph.read_with_parsed_properties(warehouse.table(VERTICES), ["game"])
    return with_properties(vertices, graph.GAME_PROPERTIES)


def player_vertices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one vertex per player, and return them with career totals and teams as columns."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_player_vertices(warehouse, GAME_DETAILS.read(spark, folder))
    vertices = graph.read_with_parsed_properties(warehouse.table(VERTICES), ["player"])
    return with_properties(vertices, graph.PLAYER_PROPERTIES)


def team_vertices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one vertex per team, and return them with their properties as columns."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_team_vertices(warehouse, TEAMS.read(spark, folder))
    vertices = graph.read_with_parsed_properties(warehouse.table(VERTICES), ["team"])
    return with_properties(vertices, graph.TEAM_PROPERTIES)


def plays_in_edges_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player-to-game edges, and return them with their properties as columns."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_plays_in_edges(warehouse, GAME_DETAILS.read(spark, folder))
    edges = graph.read_with_parsed_properties(warehouse.table(EDGES), ["plays_in"])
    return with_properties(edges, graph.PLAYS_IN_PROPERTIES)


def plays_on_edges_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player-to-team edges, and return them with their properties as columns."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_plays_on_edges(
        warehouse, GAME_DETAILS.read(spark, folder), GAMES.read(spark, folder)
    )
    edges = graph.read_with_parsed_properties(warehouse.table(EDGES), ["plays_on"])
    return with_properties(edges, graph.PLAYS_ON_PROPERTIES)


def player_pair_edges_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load teammate and opponent edges, and return them with game counts and points as columns."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_pair_edges(warehouse, GAME_DETAILS.read(spark, folder))
    edges = graph.read_with_parsed_properties(
        warehouse.table(EDGES), graph.PAIR_EDGE_TYPES
    )
    return with_properties(edges, graph.PAIR_PROPERTIES)


def named_player_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pair totals, excluding equal or null names, which may be one player with two IDs."""
    totals = graph.compute_pair_totals(
        GAME_DETAILS.read(spark, folder), names_differ=True
    )
    return totals.select(*graph.PAIR_KEY, *graph.PAIR_PROPERTIES)


def player_pair_edges_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest season into the pair edges from all other games, and return the changes."""
    warehouse = Warehouse.scratch(spark)
    details = GAME_DETAILS.read(spark, folder)
    games = GAMES.read(spark, folder)
    if (latest_season := box_scores.get_latest_season(games)) is not None:
        jobs.load_pair_edges_through(warehouse, details, games, latest_season - 1)
        jobs.merge_pair_season(warehouse, details, games, latest_season)
    return warehouse.table(graph.PAIR_EDGE_CHANGES).read().drop("season")


def graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full graph load, and count the stored vertices and edges by type."""
    warehouse = Warehouse.scratch(spark)
    jobs.load(
        warehouse,
        *(source.read(spark, folder) for source in (GAMES, TEAMS, GAME_DETAILS)),
    )
    vertex_counts = operators.count_vertices_by_type(warehouse.table(VERTICES).read())
    edge_counts = operators.count_edges_by_type(warehouse.table(EDGES).read())
    return vertex_counts.selectExpr("'vertex' AS element", "*").union(
        edge_counts.selectExpr("'edge'", "*")
    )


def staged_edges_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import staged edges, and return each distinct edge with its row count and validation result."""
    staged_edges = STAGED_EDGES.read(spark, folder)
    return jobs.import_edges(
        Warehouse.scratch(spark), staged_edges, batch=STAGED_EDGES.name
    )


def _build_player_game_graph(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    details = GAME_DETAILS.read(spark, folder)
    return graph.player_vertices(details), graph.build_plays_in_edges(details)


def best_game_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum single-game points per player name, in descending order."""
    return reports.best_game_points(*_build_player_game_graph(spark, folder))


def best_game_points_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`best_game_points` by comparing the uncast JSON strings lexicographically."""
    return operators.max_edge_text(
        *_build_player_game_graph(spark, folder), "player_name", "pts"
    )


def player_neighbor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player-to-player edge with the subject's career games-per-point ratio."""
    details = GAME_DETAILS.read(spark, folder)
    edges = graph.pair_edges(graph.compute_pair_totals(details))
    return reports.player_neighbor_report(graph.player_vertices(details), edges)


def player_top_rivals(spark: SparkSession, folder: str, top_n: int = 3) -> DataFrame:
    """Return each player's most frequent opponents, with both players' points in those games."""
    pairs = graph.build_player_pairs(GAME_DETAILS.read(spark, folder))
    opponents = materialize(pairs.filter("NOT same_group"))
    with bounded_tasks(opponents):
        top_opponents = materialize(operators.get_top_partners(opponents, top_n))
    return top_opponents.selectExpr(
        "subject_id AS player_id",
        "partner_rank AS rival_rank",
        "object_id AS rival_id",
        "num_events AS num_games",
        "subject_total AS player_points",
        "object_total AS rival_points",
        "num_partners AS num_opponents",
    )
