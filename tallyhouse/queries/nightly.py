"""Nightly loads of the request tables, with late-arriving requests assigned to their event date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import nightly as jobs
from tallyhouse.plans.requests import ARRAY_METRICS, USERS_CUMULATED
from tallyhouse.sources.inputs import WEB_EVENTS
from tallyhouse.sources.tables import Warehouse

START_DAY = date(2023, 1, 30)
LAST_NIGHT = date(2023, 2, 2)


def _run_nightly_loads(
    spark: SparkSession, folder: str, start: date, through: date
) -> Warehouse:
    warehouse = Warehouse.scratch_for_steps(spark, WEB_EVENTS, folder)
    events = WEB_EVENTS.read(spark, folder)
    jobs.start(warehouse, events, start)
    jobs.run(warehouse, events, through)
    return warehouse


def user_activity_nightly(
    spark: SparkSession,
    folder: str,
    start: date = START_DAY,
    through: date = LAST_NIGHT,
) -> DataFrame:
    """Run the nightly loads by arrival date and return all snapshots, restated for late data."""
    return (
        _run_nightly_loads(spark, folder, start, through).table(USERS_CUMULATED).read()
    )


def metric_array_nightly(
    spark: SparkSession,
    folder: str,
    start: date = START_DAY,
    through: date = LAST_NIGHT,
) -> DataFrame:
    """Run the nightly loads by arrival date and return the hit arrays for all months."""
    return _run_nightly_loads(spark, folder, start, through).table(ARRAY_METRICS).read()
