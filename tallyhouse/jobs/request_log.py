"""Load and read the typed ``request_log`` table, partitioned by event date.

Raw requests are stored in arrival order with string timestamps, so a daily load needs one full scan
for its date and another for rows without a valid date. These jobs parse and route the requests in
a single pass that also populates the quarantine table. A daily load then reads one partition.
"""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.functions.times import date_range
from tallyhouse.plans import requests
from tallyhouse.plans.requests import REQUEST_LOG, REQUEST_LOG_QUARANTINE
from tallyhouse.sources.tables import Warehouse


def load(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the request log with all raw requests."""
    _overwrite_partitions(warehouse, events, days=None, arrivals=None)


def load_days(
    warehouse: Warehouse, events: DataFrame, first_day: date, day: date
) -> None:
    """Overwrite the log partitions in a date range from raw requests, including late arrivals."""
    days = date_range(first_day, day)
    _overwrite_partitions(
        warehouse,
        requests.filter_by_date_range(events, first_day, day),
        days,
        arrivals=None,
    )


def load_received(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Rebuild the log from requests received through a past date, ready for incremental appends."""
    received_df = events.filter(requests.received_day() <= day)
    _overwrite_partitions(
        warehouse, received_df, days=None, arrivals=[], received_through=str(day)
    )


def _overwrite_partitions(
    warehouse: Warehouse, events: DataFrame, days: list[date] | None, **progress: Any
) -> None:
    log = warehouse.table(REQUEST_LOG)
    quarantine = warehouse.table(REQUEST_LOG_QUARANTINE)
    staged_writes = log.stage_with([quarantine], requests.route_requests(events), days)
    for table, staged_write in zip([quarantine, log], staged_writes, strict=True):
        table.publish(staged_write, **progress)


def add_arrivals(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Idempotently append the requests received on a past date to their event date partitions.

    Raise if log partitions were overwritten from raw requests, as they may already hold these rows.
    """
    log = warehouse.table(REQUEST_LOG)
    quarantine = warehouse.table(REQUEST_LOG_QUARANTINE)
    if (ingested_days := log.progress("arrivals", [])) is None:
        raise ConstraintViolationError(
            f"it is not known which arrivals {REQUEST_LOG.name} holds"
        )
    if str(day) in ingested_days or str(day) <= log.progress("received_through", ""):
        return
    arrivals_df = requests.route_requests(events.filter(requests.received_day() == day))
    staged_writes = log.stage_with([quarantine], arrivals_df, [day], appending=True)
    partitions_by_arrival = {
        str(day): [str(partition) for partition in log.changed_by(staged_writes[-1])]
    }
    for table, staged_write in zip([quarantine, log], staged_writes, strict=True):
        if str(day) not in (ingested_days := table.progress("arrivals", [])):
            table.publish(
                staged_write,
                arrivals=[*ingested_days, str(day)],
                days_of_arrival=partitions_by_arrival,
            )


def read_hits_for_day(warehouse: Warehouse, day: date) -> DataFrame:
    """Read one day's logged requests with a non-null user ID. The day must already be loaded."""
    return _to_user_hits(warehouse.table(REQUEST_LOG).snapshot(day))


def read_hits_due(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the hits due for processing at the end of ``day``. Each hit is due on exactly one day.

    These are the day's on-time hits plus late hits for earlier dates received that day. For the
    most recently ingested arrival date, the scan is pruned to the partitions that were appended to.
    """
    log = warehouse.table(REQUEST_LOG)
    affected_partitions = log.progress("days_of_arrival", {}).get(
        str(day), log.partitions()
    )
    earlier_df = log.read(
        partition for partition in affected_partitions if str(partition) < str(day)
    )
    on_time_df = log.snapshot(day).filter(requests.received_day() <= day)
    return _to_user_hits(
        on_time_df.union(earlier_df.filter(requests.received_day() == day))
    )


def _to_user_hits(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.isnotnull("user_id")).withColumnRenamed("event_date", "day")
