"""User activity date lists and bitmasks, and the engagement reports built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import ONE_DAY, date_range
from tallyhouse.jobs import activity as jobs
from tallyhouse.jobs import request_log
from tallyhouse.operators import activity, engagement, sketches
from tallyhouse.plans import reports, requests
from tallyhouse.plans.requests import DAILY_USER_SKETCHES, USERS_CUMULATED, WINDOWS
from tallyhouse.sources.inputs import WEB_EVENTS
from tallyhouse.sources.tables import Warehouse

REPORT_DAY = date(2023, 1, 31)


def request_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all requests into daily partitions and return the request counts per day.

    The counts cover logged, anonymous, late and quarantined requests.
    """
    warehouse = Warehouse.scratch(spark)
    request_log.load(warehouse, WEB_EVENTS.read(spark, folder))
    logged = warehouse.table(requests.REQUEST_LOG).read()
    rejected = warehouse.table(requests.REQUEST_LOG_QUARANTINE).read()
    return requests.compute_log_volumes(logged, rejected)


def user_activity_from_log(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Ingest the four days through ``day`` in one scan, then load each snapshot from its log partition."""
    warehouse = Warehouse.scratch_for_steps(spark, WEB_EVENTS, folder)
    events = WEB_EVENTS.read(spark, folder)
    days = date_range(day - 3 * ONE_DAY, day)
    jobs.bootstrap(warehouse, events, days[0] - ONE_DAY)
    request_log.load_days(warehouse, events, days[0], day)
    for snapshot_day in days:
        jobs.load_logged_day(warehouse, snapshot_day)
    return warehouse.table(USERS_CUMULATED).read(days)


def user_activity_daily_load(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Merge one day's requests into the previous day's date lists and return the new snapshot."""
    warehouse = Warehouse.scratch_for_steps(spark, WEB_EVENTS, folder)
    events = WEB_EVENTS.read(spark, folder)
    jobs.bootstrap(warehouse, events, day - ONE_DAY)
    jobs.load_day(warehouse, events, day)
    return warehouse.table(USERS_CUMULATED).snapshot(day)


def user_activity_catch_up(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Simulate recovery from an outage and return the four snapshots through ``day``.

    The first snapshot is staged but not published. The catch-up job then loads all four.
    """
    warehouse = Warehouse.scratch_for_steps(spark, WEB_EVENTS, folder)
    events = WEB_EVENTS.read(spark, folder)
    table = warehouse.table(USERS_CUMULATED)
    outage_day = day - 3 * ONE_DAY
    jobs.bootstrap(warehouse, events, outage_day - ONE_DAY)
    previous = table.snapshot(outage_day - ONE_DAY)
    hits = requests.hits(events, outage_day, outage_day)
    table.stage(requests.build_next_datelists(previous, hits, outage_day), [outage_day])
    jobs.catch_up(warehouse, events, day)
    return table.read(date_range(outage_day, day))


def user_activity_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every daily snapshot in one job and return the table."""
    warehouse = Warehouse.scratch(spark)
    jobs.backfill(warehouse, WEB_EVENTS.read(spark, folder))
    return warehouse.table(USERS_CUMULATED).read()


def user_activity_late_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill snapshots without late arrivals, restate to include them and return the table."""
    warehouse = Warehouse.scratch(spark)
    events = WEB_EVENTS.read(spark, folder)
    jobs.backfill(warehouse, events.filter(~requests.is_late_arrival()))
    jobs.restate(warehouse, events.filter(requests.is_late_arrival()))
    return warehouse.table(USERS_CUMULATED).read()


def user_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user and date on which they made a request."""
    return requests.active_days(requests.hits(WEB_EVENTS.read(spark, folder)))


def _build_datelists(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    return requests.datelists(WEB_EVENTS.read(spark, folder), day)


def user_activity_bitmask(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build each user's 32-bit month-to-date activity masks, with and without ``day``."""
    return reports.user_activity_bitmask(_build_datelists(spark, folder, day), day)


def user_activity_flags(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Derive each user's trailing monthly and weekly active-day counts and flags from their bitmask."""
    masks = activity.add_activity_bitmask(_build_datelists(spark, folder, day))
    windows = {name: WINDOWS[name] for name in ("monthly", "weekly")}
    flags = activity.add_activity_flags(
        masks.select("user_id", "activity_mask"), windows
    )
    return flags.drop("activity_mask")


def user_activity_calendar(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return whether each known user was active on each day of the month to date."""
    return activity.build_activity_calendar(
        _build_datelists(spark, folder, day), day.replace(day=1), day
    )


def user_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's active dates into intervals of consecutive days."""
    return engagement.find_activity_streaks(_build_datelists(spark, folder))


def active_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and stickiness (DAU/MAU) for each day."""
    counts = engagement.active_users(_build_datelists(spark, folder), WINDOWS)
    return counts.withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))


def user_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day of the log."""
    return engagement.compute_growth_accounting(_build_datelists(spark, folder))


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention curve of each cohort, grouping users by first active date."""
    return engagement.compute_cohort_retention(_build_datelists(spark, folder))


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly active users."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_sketches(warehouse, WEB_EVENTS.read(spark, folder))
    return sketches.estimate_active_users(
        warehouse.table(DAILY_USER_SKETCHES).read(), WINDOWS
    )


def approx_daily_hit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of hits per active user for each day."""
    daily_counts = requests.daily_hits(requests.hits(WEB_EVENTS.read(spark, folder)))
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = sketches.estimate_quantiles(
        daily_counts, ["date_current"], "num_hits", probabilities
    )
    return quantiles.withColumnsRenamed(
        {"date_current": "active_date", "num_values": "num_users"}
    )


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters, such as crawlers, that make roughly 0.5% or more of a month's requests."""
    hits = requests.hits(WEB_EVENTS.read(spark, folder))
    hits_with_month = hits.withColumn("month_start", F.trunc("day", "month"))
    heavy_hitters = sketches.find_heavy_hitters(
        hits_with_month, ["month_start"], "user_id", share=0.005, error=0.001
    )
    return heavy_hitters.withColumnsRenamed(
        {"est_rows": "est_hits", "num_rows": "month_hits"}
    )
