"""The request log and the activity and metric tables aggregated from it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tallyhouse.operators import activity, metric_arrays
from tallyhouse.operators.key_filters import prefilter_by_keys
from tallyhouse.sources.inputs import STORED_METRICS, WEB_EVENTS
from tallyhouse.sources.tables import Table, TableSpec

SITE_HITS = "site_hits"
DISTINCT_URLS = "distinct_urls"

# Each month has one partition per request log metric and one for all other metrics.
METRIC_FAMILIES = (SITE_HITS, DISTINCT_URLS, "other")

# Trailing window lengths for the active-user reports, in days.
WINDOWS = {"daily": 1, "weekly": 7, "monthly": 31}

REQUEST_LOG = TableSpec(
    "request_log",
    {
        "user_id": "bigint",
        "event_ts": "timestamp_ntz",
        "url": "string",
        "received_at": "timestamp_ntz",
        "event_date": "date",
    },
    partition_by="event_date",
)

REQUEST_LOG_QUARANTINE = TableSpec(
    "request_log_quarantine",
    {**WEB_EVENTS.columns, "reason": "string", "received_date": "date"},
    partition_by="received_date",
)

USERS_CUMULATED = TableSpec(
    "users_cumulated",
    {"user_id": "string", "dates_active": "array<date>", "date_current": "date"},
    key=("user_id", "date_current"),
    partition_by="date_current",
    bucket_by="user_id",
    lookup_by="user_id",
    revised_by=("user_id",),
)

# Early-arriving daily hit totals, buffered until their day is loaded.
HELD_HITS = TableSpec(
    "held_hits",
    {
        "user_id": "bigint",
        "date_current": "date",
        "num_hits": "bigint",
        "received_at": "timestamp_ntz",
    },
)

# Floats round counts above 16,777,216. When that happens, ``exact_array`` holds the exact values.
ARRAY_METRICS = TableSpec(
    "array_metrics",
    STORED_METRICS.columns,
    key=metric_arrays.METRIC_KEY,
    partition_by="month_and_family",
    partition_sql="concat(month_start, '_', "
    f"if(metric_name IN ('{SITE_HITS}', '{DISTINCT_URLS}'), metric_name, 'other'))",
    bucket_by="user_id",
    lookup_by="user_id",
    revised_by=metric_arrays.METRIC_KEY,
    internal={"exact_array": "array<double>"},
)

METRIC_RESTATEMENTS = TableSpec(
    "metric_restatements",
    {
        "user_id": "bigint",
        "month_start": "date",
        "slot": "int",
        "old_hits": "bigint",
        "new_hits": "bigint",
        "received_through": "date",
    },
    partition_by="received_through",
)

METRIC_UPDATE_QUARANTINE = TableSpec(
    "metric_updates_quarantine",
    {**STORED_METRICS.columns, "reason": "string", "batch": "string"},
    partition_by="batch",
)

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    {"active_date": "date", "sketch": "binary"},
    key=("active_date",),
)


def get_quarantine_spec(table: TableSpec) -> TableSpec:
    """Return the spec for requests quarantined by loads of ``table``, partitioned by month received."""
    columns = {**WEB_EVENTS.columns, "reason": "string", "received_month": "date"}
    return TableSpec(f"{table.name}_quarantine", columns, partition_by="received_month")


def get_metric_partitions(
    months: Iterable[date], families: Iterable[str] = (SITE_HITS,)
) -> list[str]:
    """Return the ``array_metrics`` partitions for the given months and ``METRIC_FAMILIES`` values."""
    return [f"{month}_{family}" for month in months for family in families]


def read_exact_hit_arrays(table: Table, months: Iterable[date]) -> DataFrame:
    """Read the ``site_hits`` arrays for the given months at full precision."""
    stored = table.read(get_metric_partitions(months), internal=True)
    exact = F.coalesce("exact_array", "metric_array").alias("metric_array")
    return stored.select(*metric_arrays.METRIC_KEY, exact)


def to_array_metrics_rows(arrays: DataFrame) -> DataFrame:
    """Convert full-precision arrays to ``array_metrics`` rows."""
    exact = F.col("metric_array")
    rounded = F.col("metric_array").cast("array<float>")
    return arrays.withColumns(
        {"metric_array": rounded, "exact_array": F.when(exact != rounded, exact)}
    )


def received_day() -> Column:
    """Return the date on which the collector stored a request."""
    return F.col("received_at").cast("date")


def days_late() -> Column:
    """Return the days between the event ``day`` and the received date of a :func:`hits` row."""
    return F.datediff(received_day(), "day")


def is_late_arrival() -> Column:
    """Return whether a raw request has a valid timestamp and arrived on a later day. Never null."""
    event_date = times.parse_strict_timestamp("event_time").cast("date")
    return F.coalesce(received_day() > event_date, F.lit(False))


def hits(
    events: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return requests with a user ID and a valid timestamp, adding the event date as ``day``.

    The date range filter is pushed down to the file scan even though the timestamps are strings.
    """
    if first is not None:
        events = events.filter(times.is_on_or_after("event_time", first))
    if last is not None:
        events = events.filter(times.is_on_or_before("event_time", last))
    valid_events = events.filter(
        F.isnotnull("user_id") & times.is_valid_timestamp("event_time")
    )
    return valid_events.withColumn("day", times.parse_date_prefix("event_time"))


def get_undated_requests(
    events: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return requests without a valid timestamp, filtered by received date as they have no event date."""
    if first is not None:
        events = events.filter(received_day() >= first)
    if last is not None:
        events = events.filter(received_day() <= last)
    return events.filter(~times.is_valid_timestamp("event_time")).withColumn(
        "reason", _undated_reason()
    )


def _undated_reason() -> Column:
    return F.when(F.isnull("event_time"), "missing_time").otherwise("invalid_time")


def filter_by_date_range(events: DataFrame, first: date, last: date) -> DataFrame:
    """Filter requests by event date, or by received date for :func:`get_undated_requests` rows."""
    event_in_range = times.is_on_or_after("event_time", first) & times.is_on_or_before(
        "event_time", last
    )
    received_in_range = received_day().between(first, last)
    # The second filter implies the first, but only the first can be pushed down to the file scan.
    prefiltered = events.filter(event_in_range | received_in_range)
    return prefiltered.filter(
        F.when(times.is_valid_timestamp("event_time"), event_in_range).otherwise(
            received_in_range
        )
    )


def route_requests(events: DataFrame) -> DataFrame:
    """Add each request's target ``table_name`` (log or quarantine) and that table's columns.

    Rows are rebalanced by date so that late arrivals do not leave small files in every partition.
    """
    table_name_sql = (
        f"if(event_ts IS NULL, '{REQUEST_LOG_QUARANTINE.name}', '{REQUEST_LOG.name}')"
    )
    parsed = events.withColumn(
        "event_ts", times.parse_strict_timestamp("event_time")
    ).withColumns(
        {
            "event_date": F.col("event_ts").cast("date"),
            "received_date": F.when(F.isnull("event_ts"), received_day()),
            "event_time": F.when(F.isnull("event_ts"), F.col("event_time")),
        }
    )
    rebalanced = parsed.hint("rebalance", "event_date", "received_date")
    return rebalanced.withColumns(
        {"table_name": F.expr(table_name_sql), "reason": _undated_reason()}
    )


def compute_log_volumes(log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count logged, anonymous, late and quarantined requests per day."""
    request_flags = log.select(
        F.col("event_date").alias("log_date"),
        F.isnull("user_id").alias("anonymous"),
        (received_day() > F.col("event_date")).alias("late"),
        F.lit(False).alias("quarantined"),
    ).union(quarantine.selectExpr("received_date", "false", "false", "true"))
    return request_flags.groupBy("log_date").agg(
        F.count_if(~F.col("quarantined")).alias("num_requests"),
        *(
            F.count_if(flag).alias(f"num_{flag}")
            for flag in ("anonymous", "late", "quarantined")
        ),
    )


def active_days(user_hits: DataFrame) -> DataFrame:
    """Return the distinct (user, day) pairs in :func:`hits` output."""
    return activity.get_daily_active_users(user_hits, "user_id", "day")


def datelists(events: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the ``users_cumulated`` snapshot for ``as_of``, by default the log's latest day."""
    return activity.build_datelists(active_days(hits(events, last=as_of)), as_of)


def build_next_datelists(
    previous: DataFrame, user_hits: DataFrame, day: date, hashed: bool = False
) -> DataFrame:
    """Build a day's ``users_cumulated`` snapshot from its :func:`hits` and the previous snapshot."""
    return activity.advance_datelists(previous, active_days(user_hits), day, hashed)


def daily_hits(user_hits: DataFrame) -> DataFrame:
    """Count :func:`hits` per user and day as ``num_hits``."""
    return metric_arrays.count_daily_hits(user_hits, "user_id", "day")


def compute_daily_totals(user_hits: DataFrame, with_urls: bool = False) -> DataFrame:
    """Compute :func:`daily_hits` with the latest ``received_at`` and, optionally, ``num_urls``.

    Spark shuffles by URL for the distinct count, which spreads a crawler's rows across tasks.
    """
    url_aggregates = [F.count_distinct("url").alias("num_urls")] if with_urls else []
    return user_hits.groupBy("user_id", F.col("day").alias("date_current")).agg(
        F.count("*").alias("num_hits"),
        F.max("received_at").alias("received_at"),
        *url_aggregates,
    )


def hit_arrays(daily_counts: DataFrame, end_date: date | None = None) -> DataFrame:
    """Pack :func:`daily_hits` into ``site_hits`` arrays through ``end_date`` or each user's last day."""
    return metric_arrays.pack_metric_arrays(
        daily_counts, {SITE_HITS: "num_hits"}, end_date and F.lit(end_date)
    )


def compute_restatements(arrays: DataFrame, late_hits: DataFrame) -> DataFrame:
    """Return the array slots changed by late-arriving :func:`daily_hits`, with old and new values."""
    slots = late_hits.select(
        "user_id",
        F.trunc("date_current", "month").alias("month_start"),
        F.dayofmonth("date_current").alias("slot"),
        "num_hits",
    )
    join_keys = ["user_id", "month_start"]
    stored = prefilter_by_keys(
        arrays.filter(F.col("metric_name") == SITE_HITS), slots, join_keys
    )
    old_hits = F.coalesce(
        F.try_element_at("metric_array", "slot").cast("bigint"), F.lit(0)
    )
    return slots.join(stored, join_keys, "left").select(
        "user_id",
        "month_start",
        "slot",
        old_hits.alias("old_hits"),
        (old_hits + F.col("num_hits")).alias("new_hits"),
    )
