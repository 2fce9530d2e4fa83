"""Reports and lookups that read warehouse tables instead of the raw input."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import MissingState
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.operators import activity, cumulative
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans import reports
from tallyhouse.plans.facts import FACTS
from tallyhouse.plans.graph import (
    EDGES,
    PAIR_EDGE_TYPES,
    VERTICES,
    read_with_parsed_properties,
)
from tallyhouse.plans.players import CAREER_LAYOUT, PLAYERS
from tallyhouse.plans.requests import USERS_CUMULATED
from tallyhouse.sources.tables import Partition, Table, TableSpec, Warehouse

# Maps each report to the :class:`StoredReports` field it requires besides the warehouse, if any.
REPORTS = {
    "player_growth_ranking": "season",
    "facts_with_teams": "teams",
    "absence_rate": None,
    "absence_rate_home_away": None,
    "best_game_points": None,
    "player_neighbor_report": None,
    "user_activity_bitmask": "day",
}


@dataclass(frozen=True)
class StoredReports:
    """Runs the reports in :mod:`tallyhouse.plans.reports`, reading only the required partitions."""

    warehouse: Warehouse
    season: int | None = None
    day: date | None = None
    teams: DataFrame | None = None

    def compute(self, name: str) -> DataFrame:
        """Compute the named report from ``REPORTS``."""
        input_readers = {
            "player_growth_ranking": lambda: [
                self._table(PLAYERS).snapshot(self.season)
            ],
            "facts_with_teams": lambda: [self._table(FACTS).read(), self.teams],
            "absence_rate": lambda: [self._table(FACTS).read()],
            "absence_rate_home_away": lambda: [self._table(FACTS).read()],
            "best_game_points": lambda: self._players_and_edges("plays_in"),
            "player_neighbor_report": lambda: self._players_and_edges(*PAIR_EDGE_TYPES),
            "user_activity_bitmask": lambda: [
                self._table(USERS_CUMULATED).snapshot(self.day),
                self.day,
            ],
        }
        return getattr(reports, name)(*input_readers[name]())

    def publish(self, target: Warehouse) -> None:
        """Write each report to a table of the same name in ``target``, overwriting prior output."""

        def write_report(name: str) -> None:
            report_df = self.compute(name)
            target.table(TableSpec(name, dict(report_df.dtypes))).replace_table(
                report_df
            )

        with bounded_tasks(self._table(FACTS).read(), self._table(EDGES).read()):
            run_concurrently(
                target.spark, *(partial(write_report, name) for name in REPORTS)
            )

    def _players_and_edges(self, *edge_types: str) -> list[DataFrame]:
        return [
            read_with_parsed_properties(self._table(VERTICES), ["player"]),
            read_with_parsed_properties(self._table(EDGES), edge_types),
        ]

    def _table(self, spec: TableSpec) -> Table:
        table = self.warehouse.table(spec)
        if not table.is_stored():
            raise MissingState(f"{spec.name} has not been loaded")
        return table


def lookup_by_keys(table: Table, partition: Partition, *keys: str) -> DataFrame:
    """Return the rows in a partition whose first non-partition key column is in ``keys``.

    The scan prunes buckets and uses Bloom filters to skip row groups.
    """
    spec = table.spec
    key_column = next(
        name for name in spec.key or spec.columns if name != spec.partition_by
    )
    key_literals = [F.lit(key).cast(spec.columns[key_column]) for key in keys]
    return table.snapshot(partition).filter(F.col(key_column).isin(key_literals))


def get_player_history(players: Table, season: int, player_name: str) -> DataFrame:
    """Return one row for each season the player has played, as of the ``season`` snapshot."""
    return cumulative.flatten_history(
        lookup_by_keys(players, season, player_name), CAREER_LAYOUT
    )


def get_user_monthly_activity(users: Table, day: date, user_id: str) -> DataFrame:
    """Return a user's month-to-date daily activity flags, as of the ``day`` snapshot."""
    return activity.build_activity_calendar(
        lookup_by_keys(users, day, user_id), day.replace(day=1), day
    )
