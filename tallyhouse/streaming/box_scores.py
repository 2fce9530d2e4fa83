"""Streaming jobs for box scores and game headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.jobs import facts as fact_jobs
from tallyhouse.jobs.concurrency import meanwhile
from tallyhouse.operators.key_filters import semi_join_on_keys
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans import facts, graph
from tallyhouse.plans.facts import GAME_HEADERS, HEADER_COLUMNS
from tallyhouse.sources.inputs import GAME_DETAILS
from tallyhouse.sources.scratch import temporary
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.batches import MicroBatch, create_batch_writer

PENDING_LINES = TableSpec("waiting_lines", GAME_DETAILS.columns)

# Interval, in batches, at which all pending lines are retried and the matched ones are purged.
_BATCHES_PER_SWEEP = 32


def fact_table(
    warehouse: Warehouse, details: DataFrame, games: DataFrame
) -> DataStreamWriter:
    """Maintain ``fact_game_details`` from streams of box-score lines and game headers.

    After a batch load, new lines are joined to its headers and deduplicated against its facts.
    """
    lines = details.select(F.struct("*").alias("line"))
    headers = games.select(F.struct(*HEADER_COLUMNS).alias("header"))
    combined = lines.unionByName(headers, allowMissingColumns=True)
    return create_batch_writer(warehouse, combined, "fact_table", upsert_facts)


def upsert_facts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Deduplicate and upsert the lines that have a game header, and buffer the rest as pending.

    Headers are committed last, because pending lines are retried when their header is new.
    """
    headers_table = warehouse.table(GAME_HEADERS)
    pending_table = warehouse.table(PENDING_LINES)
    if not batch.is_new_to(headers_table):
        return
    new_lines, games = (
        batch.rows.filter(F.isnotnull(f"{record_type}.game_id")).select(
            f"{record_type}.*"
        )
        for record_type in ("line", "header")
    )
    retry_all = (batch.number + 1) % _BATCHES_PER_SWEEP == 0

    def write_pending_lines(joined_lines: DataFrame) -> None:
        if batch.is_new_to(pending_table):
            write = pending_table.replace_table if retry_all else pending_table.append
            write(joined_lines.filter("NOT has_header"), **batch.mark)

    with temporary(fact_jobs.new_headers(warehouse, games)) as (new_headers, _):
        lines_to_retry = pending_table.read()
        if not retry_all:
            lines_to_retry = skew_join(
                lines_to_retry, new_headers, ["game_id"], "left_semi"
            )
        lines = new_lines.unionByName(lines_to_retry)
        existing_headers = semi_join_on_keys(headers_table.read(), lines, ["game_id"])
        with (
            temporary(
                facts.join_game_headers(
                    lines, existing_headers.unionByName(new_headers)
                )
            ) as (joined_lines, _),
            meanwhile(warehouse.spark, lambda: write_pending_lines(joined_lines)),
        ):
            fact_jobs.upsert_winners(
                warehouse, fact_jobs.with_defenders(warehouse, joined_lines)
            )
        headers_table.append(new_headers, **batch.mark)


def player_vertices(warehouse: Warehouse, details: DataFrame) -> DataStreamWriter:
    """Maintain player career totals in ``vertices``."""
    lines = details.select("player_id", "player_name", "team_id", "pts")
    return create_batch_writer(
        warehouse, lines, "player_vertices", add_to_player_vertices
    )


def add_to_player_vertices(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the vertices of the players in the batch."""
    table = warehouse.table(graph.VERTICES)
    if batch.is_new_to(table):
        with temporary(graph.player_vertices(batch.rows)) as (increments, _):
            updated_vertices = graph.merge_player_vertices(
                table.read(["player"]), increments
            )
            table.revise(updated_vertices, **batch.mark)
