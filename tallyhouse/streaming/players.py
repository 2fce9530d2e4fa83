"""Streaming job for player season records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.jobs import dimensions
from tallyhouse.operators import cumulative
from tallyhouse.operators.key_filters import semi_join_on_keys
from tallyhouse.plans.players import (
    FIRST_SEASON,
    PLAYERS,
    PLAYERS_SCD,
    STATISTICS_LAYOUT,
)
from tallyhouse.sources.scratch import temporary
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.batches import MicroBatch, create_batch_writer

PLAYER_HISTORIES = TableSpec(
    "player_histories",
    {name: PLAYERS.columns[name] for name in ("player_name", "season_stats")},
    revised_by=STATISTICS_LAYOUT.keys,
)

_UNBOUNDED_SEASON_RANGE = (-(2**31), 2**31 - 1)


def state_dimension(
    warehouse: Warehouse,
    seasons: DataFrame,
    as_of: int,
    first_season: int = FIRST_SEASON,
) -> DataStreamWriter:
    """Maintain ``players_scd`` through season ``as_of``. Seasons may arrive out of order.

    SCD intervals are computed from streamed data only, so the input must include past seasons too.
    """
    rows = seasons.select(
        *STATISTICS_LAYOUT.keys, STATISTICS_LAYOUT.period, *STATISTICS_LAYOUT.measures
    )
    process_batch = partial(restate_players, as_of=as_of, first_season=first_season)
    return create_batch_writer(
        warehouse, rows, f"state_dimension_{as_of}", process_batch
    )


def restate_players(
    warehouse: Warehouse,
    batch: MicroBatch,
    as_of: int,
    first_season: int = FIRST_SEASON,
) -> None:
    """Merge a batch into the player histories and recompute the affected players' SCD intervals.

    A history is the set of all seasons seen, so applying a batch is idempotent, and streams for
    different ``as_of`` versions can share the same history.
    """
    histories = warehouse.table(PLAYER_HISTORIES)
    affected_histories = semi_join_on_keys(
        histories.read(), batch.rows, STATISTICS_LAYOUT.keys
    )
    seasons = cumulative.flatten_history(
        affected_histories, STATISTICS_LAYOUT
    ).unionByName(batch.rows)
    merged = cumulative.build_snapshot(
        seasons, STATISTICS_LAYOUT, *_UNBOUNDED_SEASON_RANGE
    )
    with temporary(merged.drop(STATISTICS_LAYOUT.as_of)) as (updated_histories, _):
        histories.revise(updated_histories)
        latest_season = dimensions.latest_version(warehouse.table(PLAYERS_SCD)) or as_of
        for season in range(latest_season + 1, as_of + 1):
            dimensions.merge_idle_season(warehouse, season)
        dimensions.restate_states(
            warehouse, updated_histories, max(latest_season, as_of), first_season
        )
