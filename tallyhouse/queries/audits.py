"""Data quality checks to review before loading the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_strict_timestamp
from tallyhouse.jobs import graph as graph_jobs
from tallyhouse.operators import constraints, cumulative, facts, sketches
from tallyhouse.operators.graph import find_dangling_edges
from tallyhouse.plans import box_scores, graph
from tallyhouse.plans.box_scores import LINE_KEY, get_line_dedupe_order
from tallyhouse.plans.facts import (
    FACTS,
    HEADER_COLUMNS,
    SOURCE_KEY,
    join_game_headers,
    get_rejected_lines,
)
from tallyhouse.plans.requests import ARRAY_METRICS
from tallyhouse.sources import inputs
from tallyhouse.sources.inputs import GAME_DETAILS, GAMES, STAGED_EDGES
from tallyhouse.sources.tables import Warehouse


def source_period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max season and event time, which bound the cumulative loads."""
    season_bounds = cumulative.get_period_bounds(
        inputs.PLAYER_SEASONS.read(spark, folder), "season"
    )
    time_bounds = cumulative.get_period_bounds(
        inputs.WEB_EVENTS.read(spark, folder), parse_strict_timestamp("event_time")
    )
    return time_bounds.withColumn(
        "seasons", season_bounds.select(F.struct("*")).scalar()
    ).selectExpr(
        "seasons.first_period AS first_season",
        "seasons.last_period AS last_season",
        "first_period AS first_event_time",
        "last_period AS last_event_time",
        "undated_rows AS invalid_times",
    )


def duplicate_detail_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (game, team, player) keys in the raw box scores."""
    return facts.find_duplicate_keys(
        GAME_DETAILS.read(spark, folder), LINE_KEY, count_col="game_id"
    )


def number_duplicate_details(spark: SparkSession, folder: str) -> DataFrame:
    """Number the raw box score lines within each key, listing the extra duplicates first."""
    return facts.number_duplicates(
        GAME_DETAILS.read(spark, folder), LINE_KEY, get_line_dedupe_order()
    )


def dedupe_game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically deduplicate box score lines by game, team and player, keeping whole rows."""
    return facts.dedupe(
        GAME_DETAILS.read(spark, folder), LINE_KEY, get_line_dedupe_order()
    )


def dated_game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return one line per game, team and player, enriched with game date, season and home team."""
    details = GAME_DETAILS.read(spark, folder)
    headers = GAMES.read(spark, folder)
    return facts.enrich_and_dedupe(
        details,
        headers.select(*HEADER_COLUMNS),
        "game_id",
        LINE_KEY,
        get_line_dedupe_order(),
    )


def rejected_game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw lines that the fact load would quarantine, with their rejection reasons."""
    return get_rejected_lines(
        join_game_headers(GAME_DETAILS.read(spark, folder), GAMES.read(spark, folder))
    )


def approx_grain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each candidate key in the raw box scores."""
    return sketches.profile_candidate_keys(
        GAME_DETAILS.read(spark, folder), box_scores.CANDIDATE_KEYS
    )


def box_score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile game header scores with box score totals, flagging games missing either side."""
    return box_scores.reconcile_scores(
        GAMES.read(spark, folder), GAME_DETAILS.read(spark, folder)
    )


def fact_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact table key violations that would remain if lines were only deduplicated per game."""
    line_keys = GAME_DETAILS.read(spark, folder).select(*LINE_KEY).distinct()
    fact_keys = (
        line_keys.join(GAMES.read(spark, folder), "game_id")
        .select(*SOURCE_KEY)
        .toDF(*FACTS.key)
    )
    return constraints.key_violations(fact_keys, FACTS.key)


def metric_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find and classify the key violations that inserting the metric updates would cause."""
    updates = inputs.METRIC_UPDATES.read(spark, folder)
    existing_metrics = inputs.STORED_METRICS.read(spark, folder)
    return constraints.key_violations(updates, ARRAY_METRICS.key, existing_metrics)


def edge_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Load edges from the box scores, then find the staged keys that an insert would reject."""
    warehouse = Warehouse.scratch(spark)
    staged_edges = STAGED_EDGES.read(spark, folder)
    details = GAME_DETAILS.read(spark, folder)
    games = GAMES.read(spark, folder)
    graph_jobs.load_edges(warehouse, details, games)
    graph_jobs.load_plays_on_edges(warehouse, details, games)
    return constraints.key_violations(
        staged_edges, graph.EDGES.key, warehouse.table(graph.EDGES).read()
    )


def edge_enum_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged edges whose vertex or edge type is not an allowed enum value."""
    return constraints.find_enum_violations(
        STAGED_EDGES.read(spark, folder), graph.EDGES.labels
    )


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged edges whose subject or object vertex is missing from the graph."""
    sources = (
        source.read(spark, folder) for source in (GAMES, inputs.TEAMS, GAME_DETAILS)
    )
    return find_dangling_edges(
        STAGED_EDGES.read(spark, folder), graph.build_all_vertices(*sources)
    )
