"""Queries that run each streaming job over all input files in micro-batches of ``batch_bytes``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.jobs import dimensions
from tallyhouse.operators.graph import with_properties
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans.facts import FACTS
from tallyhouse.plans.graph import PLAYER_PROPERTIES, VERTICES
from tallyhouse.plans.players import LATEST_SEASON, PLAYERS_SCD
from tallyhouse.plans.requests import ARRAY_METRICS
from tallyhouse.sources.inputs import (
    BYTES_PER_BATCH,
    GAME_DETAILS,
    GAMES,
    PLAYER_SEASONS,
    WEB_EVENTS,
    Input,
)
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming import box_scores, players, requests


def _run(
    spark: SparkSession,
    folder: str,
    batch_bytes: int,
    job: Callable[..., DataStreamWriter],
    *sources: Input,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    writer = job(
        warehouse, *(source.stream(spark, folder, batch_bytes) for source in sources)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return warehouse


def stream_daily_hits(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Count hits per user and day from the request stream."""
    warehouse = _run(spark, folder, batch_bytes, requests.daily_hits, WEB_EVENTS)
    return warehouse.table(requests.DAILY_HITS).read()


def stream_user_datelists(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Build each user's active dates and activity bitmask from the request stream."""
    warehouse = _run(spark, folder, batch_bytes, requests.user_datelists, WEB_EVENTS)
    return requests.get_current_datelists(warehouse)


def stream_metric_array_upsert(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Upsert monthly hit arrays from the request stream. A day may span several micro-batches."""
    warehouse = _run(spark, folder, batch_bytes, requests.hit_arrays, WEB_EVENTS)
    return warehouse.table(ARRAY_METRICS).read()


def stream_daily_active_users(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Count active users, on-time hits and late hits per day from the request stream."""
    warehouse = _run(
        spark, folder, batch_bytes, requests.daily_active_users, WEB_EVENTS
    )
    return warehouse.table(requests.DAILY_ACTIVE_USERS).read()


def stream_request_dedupe(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Deduplicate the stream to one typed row per request, however late duplicates arrive."""
    warehouse = _run(spark, folder, batch_bytes, requests.distinct_requests, WEB_EVENTS)
    return warehouse.table(requests.REQUESTS).read()


def stream_fact_load(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Load the fact table from the ``game_details`` and ``games`` streams.

    The streams may contain duplicates, corrections and out-of-order records.
    """
    with bounded_tasks(GAME_DETAILS.read_arrived(spark, folder)):
        warehouse = _run(
            spark, folder, batch_bytes, box_scores.fact_table, GAME_DETAILS, GAMES
        )
    return warehouse.table(FACTS).read()


def stream_player_vertices(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Build player vertices from the box-score stream and unpack their career totals."""
    warehouse = _run(
        spark, folder, batch_bytes, box_scores.player_vertices, GAME_DETAILS
    )
    return with_properties(
        warehouse.table(VERTICES).read(["player"]), PLAYER_PROPERTIES
    )


def stream_players_scd(
    spark: SparkSession,
    folder: str,
    batch_bytes: int = BYTES_PER_BATCH,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Build the SCD Type 2 player dimension from season rows that may arrive out of order."""
    job = partial(players.state_dimension, as_of=season)
    warehouse = _run(spark, folder, batch_bytes, job, PLAYER_SEASONS)
    return dimensions.version(warehouse.table(PLAYERS_SCD), season)
