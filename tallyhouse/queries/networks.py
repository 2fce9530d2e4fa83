"""Graph analytics queries over the player network, plus team strength ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.networks import (
    centrality,
    cohesion,
    communities,
    connectivity,
    embeddings,
)
from tallyhouse.operators.ratings import compute_colley_ratings
from tallyhouse.plans import box_scores, graph
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES
from tallyhouse.sources.scratch import materialize


def _materialize_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(box_scores.build_appearances(GAME_DETAILS.read(spark, folder)))


def _rename_node_to_player_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("node", "player_id")


def teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return _rename_node_to_player_id(
        connectivity.find_connected_components(
            graph.build_teammate_memberships(_materialize_appearances(spark, folder))
        )
    )


def teammate_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest paths in the teammate graph from the player with the most appearances."""
    memberships = graph.build_teammate_memberships(
        _materialize_appearances(spark, folder)
    )
    appearance_counts = memberships.groupBy("node").count()
    source_id = appearance_counts.agg(
        F.min_by("node", F.struct(-F.col("count"), "node"))
    ).first()[0]
    return _rename_node_to_player_id(
        connectivity.compute_shortest_paths(memberships, source_id)
    ).select(
        "player_id",
        F.lit(source_id).cast("bigint").alias("source_id"),
        "hops",
        F.col("via").alias("via_id"),
    )


def approx_teammate_reach(spark: SparkSession, folder: str, hops: int = 3) -> DataFrame:
    """Estimate how many players are within ``hops`` hops of each player in the teammate graph."""
    return _rename_node_to_player_id(
        connectivity.estimate_reach(
            graph.build_teammate_memberships(_materialize_appearances(spark, folder)),
            hops,
        )
    )


def teammate_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute triangle counts and clustering coefficients. Players who bridge teams score low."""
    return _rename_node_to_player_id(
        cohesion.triangles(
            graph.build_teammate_memberships(_materialize_appearances(spark, folder))
        )
    )


def teammate_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's k-core number in the teammate graph."""
    appearances = _materialize_appearances(spark, folder)
    memberships = graph.build_teammate_memberships(appearances)
    primary_teams = graph.get_primary_teams(appearances)
    return _rename_node_to_player_id(
        cohesion.compute_core_numbers(memberships, locality=primary_teams)
    )


def teammate_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of players who played together much more often than with others."""
    appearances = _materialize_appearances(spark, folder)
    memberships = graph.build_teammate_memberships(appearances)
    primary_teams = graph.get_primary_teams(appearances)
    return _rename_node_to_player_id(
        communities.detect_communities(memberships, seeds=primary_teams)
    )


def player_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's PageRank among teammates and opponents, weighted by shared games."""
    game_details = GAME_DETAILS.read(spark, folder).filter(
        all_not_null(box_scores.APPEARANCE_KEY)
    )
    memberships = game_details.selectExpr(
        "player_id AS node", "game_id AS group"
    ).distinct()
    return _rename_node_to_player_id(centrality.pagerank(materialize(memberships)))


def player_graph_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a unit-length embedding for each player.

    A high dot product indicates similar careers and likely teammates.
    """
    appearances = box_scores.build_appearances(GAME_DETAILS.read(spark, folder))
    memberships = materialize(
        graph.build_team_season_memberships(appearances, GAMES.read(spark, folder))
    )
    return _rename_node_to_player_id(embeddings.embeddings(memberships))


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Colley ratings per team and season, which adjust for strength of schedule."""
    ratings = compute_colley_ratings(
        box_scores.get_game_results(GAMES.read(spark, folder))
    )
    return ratings.select("competitor.*", "wins", "losses", "rating")
