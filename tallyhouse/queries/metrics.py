"""Loads, corrections and reports for the monthly metric arrays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import ONE_DAY, date_range
from tallyhouse.jobs import metrics as jobs
from tallyhouse.jobs import request_log
from tallyhouse.jobs.concurrency import meanwhile
from tallyhouse.operators import metric_arrays
from tallyhouse.plans import requests
from tallyhouse.plans.requests import ARRAY_METRICS, METRIC_RESTATEMENTS
from tallyhouse.sources.inputs import METRIC_UPDATES, STORED_METRICS, WEB_EVENTS
from tallyhouse.sources.tables import Warehouse


def _store_metrics(warehouse: Warehouse, folder: str) -> None:
    warehouse.table(ARRAY_METRICS).replace_table(
        STORED_METRICS.read(warehouse.spark, folder)
    )


def metric_array_daily_upsert(
    spark: SparkSession, folder: str, end_date: date = date(2023, 1, 8)
) -> DataFrame:
    """Load month-to-date requests, upsert their metrics one day at a time, and return the table."""
    warehouse = Warehouse.scratch_for_steps(spark, STORED_METRICS, folder)
    month_start = end_date.replace(day=1)
    with meanwhile(spark, lambda: _store_metrics(warehouse, folder)):
        request_log.load_days(
            warehouse, WEB_EVENTS.read(spark, folder), month_start, end_date
        )
    for day in date_range(month_start, end_date):
        jobs.load_logged_day(warehouse, day)
    return warehouse.table(ARRAY_METRICS).read()


def metric_array_restart(
    spark: SparkSession, folder: str, skipped_date: date = date(2023, 1, 30)
) -> DataFrame:
    """Simulate recovery from a missed daily run, and return the table.

    Daily runs load the day before and the day after ``skipped_date``. The catch-up run then detects
    the gap, backfills it and continues through the second day after ``skipped_date``.
    """
    warehouse = Warehouse.scratch_for_steps(spark, WEB_EVENTS, folder)
    events = WEB_EVENTS.read(spark, folder)
    jobs.bootstrap(warehouse, events, skipped_date - 2 * ONE_DAY)
    jobs.load_day(warehouse, events, skipped_date - ONE_DAY)
    jobs.load_day(warehouse, events, skipped_date + ONE_DAY)
    jobs.catch_up(warehouse, events, skipped_date + 2 * ONE_DAY)
    return warehouse.table(ARRAY_METRICS).read()


def metric_array_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the hit and distinct URL arrays from all events in one job, and return the table."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill(warehouse, WEB_EVENTS.read(spark, folder))
    return warehouse.table(ARRAY_METRICS).read()


def metric_array_late_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Load on-time hits, add late-arriving hits, and return the restated array elements."""
    warehouse = Warehouse.scratch(spark)
    events = WEB_EVENTS.read(spark, folder)
    jobs.load_punctual_hits(warehouse, events)
    if last_received_date := events.agg(F.max(requests.received_day())).first()[0]:
        jobs.add_late_hits(warehouse, events, last_received_date)
    return warehouse.table(METRIC_RESTATEMENTS).read().drop("received_through")


def metrics_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a batch of new and corrected arrays into the existing metrics, and return the table."""
    warehouse = Warehouse.scratch(spark)
    _store_metrics(warehouse, folder)
    jobs.upsert_batch(
        warehouse, METRIC_UPDATES.read(spark, folder), batch=METRIC_UPDATES.name
    )
    return warehouse.table(ARRAY_METRICS).read()


def user_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per user per day."""
    return requests.daily_hits(requests.hits(WEB_EVENTS.read(spark, folder)))


def metric_array_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored arrays into daily rows with month-to-date totals."""
    return metric_arrays.unpack_metric_arrays(STORED_METRICS.read(spark, folder))


def metric_array_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored arrays across all users into daily totals per metric."""
    return metric_arrays.compute_daily_totals(STORED_METRICS.read(spark, folder))


def metric_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly totals and month-over-month growth per user and metric."""
    return metric_arrays.compute_month_over_month(STORED_METRICS.read(spark, folder))
