"""Nightly load of ``users_cumulated`` and ``array_metrics``, including late-arriving requests.

Each run scans the raw requests once and appends those received that day to the request log. Hits
due for processing are aggregated once and shared by both tables. After the run, every snapshot and
monthly partition matches a full reload of all requests received so far.

Each table commits the run date atomically with its final write, so an interrupted run can resume
without double counting. Do not load requests into these tables with other jobs between runs.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.errors import ConstraintViolationError, MissingState
from tallyhouse.functions.times import ONE_DAY, date_range
from tallyhouse.jobs import activity, metrics, request_log
from tallyhouse.jobs.concurrency import run_concurrently
from tallyhouse.plans import requests
from tallyhouse.plans.requests import ARRAY_METRICS, USERS_CUMULATED
from tallyhouse.sources.scratch import temporary
from tallyhouse.sources.tables import Warehouse


def start(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Bootstrap the request log and both nightly tables from requests received through ``day``."""
    loaded_days = [
        *warehouse.table(USERS_CUMULATED).partitions(),
        *metrics.finished_days(warehouse),
    ]
    if (latest_day := max(loaded_days, default=day)) > day:
        raise ConstraintViolationError(
            f"the nights cannot start before {latest_day}, which is loaded"
        )
    received_df = events.filter(requests.received_day() <= day)
    loaders = (request_log.load_received, activity.bootstrap, metrics.bootstrap)
    run_concurrently(
        warehouse.spark,
        *(partial(loader, warehouse, received_df, day) for loader in loaders),
    )
    daily = requests.daily_hits(requests.hits(received_df))
    activity.restate_days(warehouse, daily, day - ONE_DAY, night=str(day))
    warehouse.table(ARRAY_METRICS).record_progress(night=str(day))


def run(warehouse: Warehouse, events: DataFrame, through: date) -> None:
    """Run all pending nightly loads, attributing late-arriving requests to their event date."""
    last_run_dates = [
        warehouse.table(spec).progress("night")
        for spec in (USERS_CUMULATED, ARRAY_METRICS)
    ]
    if None in last_run_dates:
        raise MissingState("the nightly runs have not been started")
    for day in date_range(date.fromisoformat(min(last_run_dates)) + ONE_DAY, through):
        _run_nightly_load(warehouse, events, day)


def _run_nightly_load(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    _check_no_double_counting(warehouse)
    loaders = [(USERS_CUMULATED, _load_datelists), (ARRAY_METRICS, metrics.add_days)]
    pending = [
        loader
        for spec, loader in loaders
        if warehouse.table(spec).progress("night") < str(day)
    ]
    request_log.add_arrivals(warehouse, events, day)
    with temporary(
        requests.compute_daily_totals(request_log.read_hits_due(warehouse, day))
    ) as (daily, _):
        actions = (
            partial(loader, warehouse, daily, day, night=str(day)) for loader in pending
        )
        run_concurrently(warehouse.spark, *actions)


def _check_no_double_counting(warehouse: Warehouse) -> None:
    """Raise if another load has counted hits beyond the last nightly run.

    Adding a date to a date list is idempotent, but incrementing a hit count is not.
    """
    table = warehouse.table(ARRAY_METRICS)
    counted_days = [
        *map(str, metrics.finished_days(warehouse)),
        table.progress("corrected_through", ""),
    ]
    if max(counted_days) > table.progress("night"):
        raise ConstraintViolationError(
            f"another load counted hits up to {max(counted_days)}; start there"
        )


def _load_datelists(
    warehouse: Warehouse, daily: DataFrame, day: date, **progress: Any
) -> None:
    """Load the day's date list snapshot, then restate earlier snapshots.

    The incremental load runs first because a restated snapshot is no longer fully bucketed.
    """
    activity.add_days(warehouse, daily, day)
    activity.restate_days(warehouse, daily, day - ONE_DAY, **progress)
