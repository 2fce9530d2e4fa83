"""Streaming jobs for the request log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.times import parse_strict_timestamp
from tallyhouse.jobs.metrics import add_hit_arrays
from tallyhouse.operators import activity
from tallyhouse.operators.key_filters import semi_join_on_keys
from tallyhouse.plans import requests
from tallyhouse.plans.requests import ARRAY_METRICS, USERS_CUMULATED
from tallyhouse.sources.inputs import WEB_EVENTS
from tallyhouse.sources.scratch import temporary
from tallyhouse.sources.tables import Table, TableSpec, Warehouse
from tallyhouse.streaming.batches import MicroBatch, create_batch_writer

# Requests received up to this many days late still count towards daily active users.
ALLOWED_LATENESS_DAYS = 1

DAILY_HITS = TableSpec(
    "daily_hits",
    {"user_id": "bigint", "date_current": "date", "num_hits": "bigint"},
    key=("user_id", "date_current"),
    partition_by="date_current",
)

USER_DATELISTS = TableSpec(
    "user_datelists",
    {name: USERS_CUMULATED.columns[name] for name in ("user_id", "dates_active")},
    key=("user_id",),
    revised_by=("user_id",),
)

DAILY_VISITORS = TableSpec(
    "daily_visitors",
    {
        "user_id": "bigint",
        "active_date": "date",
        "num_hits": "bigint",
        "late_hits": "bigint",
    },
    key=("user_id", "active_date"),
    partition_by="active_date",
)

DAILY_ACTIVE_USERS = TableSpec(
    "daily_active_users",
    {
        "active_date": "date",
        "active_users": "bigint",
        "num_hits": "bigint",
        "late_hits": "bigint",
    },
    key=("active_date",),
)

LATE_REQUESTS = TableSpec("late_requests", WEB_EVENTS.columns)

# No primary key is declared, because user_id and url can be null.
REQUESTS = TableSpec(
    "requests",
    {
        "user_id": "bigint",
        "event_ts": "timestamp_ntz",
        "url": "string",
        "event_date": "date",
    },
    partition_by="event_date",
)

REQUEST_QUARANTINE = TableSpec(
    "requests_quarantine", {**WEB_EVENTS.columns, "reason": "string"}
)


def _select_user_days(events: DataFrame) -> DataFrame:
    return requests.hits(events).select("user_id", "day")


def daily_hits(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain ``daily_hits``, the number of requests per user and day."""
    return create_batch_writer(
        warehouse, _select_user_days(events), "daily_hits", add_daily_hits
    )


def add_daily_hits(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add a batch's hits to the counts for their event dates."""
    _increment_counts(
        warehouse.table(DAILY_HITS), requests.daily_hits(batch.rows), batch
    )


def _increment_counts(table: Table, counts: DataFrame, batch: MicroBatch) -> list[date]:
    """Add ``counts`` to the totals in a date-partitioned table and return the affected dates."""
    spec = table.spec
    sums = [F.sum(name).alias(name) for name in spec.columns if name not in spec.key]
    with temporary(counts, days=F.collect_set(spec.partition_by)) as (
        increments,
        metrics,
    ):
        if batch.is_new_to(table):
            totals = (
                table.read(metrics["days"])
                .unionByName(increments)
                .groupBy(*spec.key)
                .agg(*sums)
            )
            rebalanced = totals.hint("rebalance", spec.partition_by)
            table.write_partitions(rebalanced, metrics["days"], **batch.mark)
    return metrics["days"]


def user_datelists(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain ``user_datelists``: each user's active dates, the source of the activity bitmask."""
    return create_batch_writer(
        warehouse, _select_user_days(events), "user_datelists", add_active_dates
    )


def add_active_dates(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Merge a batch's active dates into each user's datelist. The set union is idempotent."""
    table = warehouse.table(USER_DATELISTS)
    datelists = activity.build_datelists(requests.active_days(batch.rows), date.max)
    with temporary(datelists, latest=F.max(F.array_max("dates_active"))) as (
        incoming,
        metrics,
    ):
        if metrics["latest"] is not None:
            as_of = max(metrics["latest"], _get_latest_day(table))
            existing = semi_join_on_keys(table.read(), incoming, table.spec.key)
            table.revise(
                activity.merge_datelists(existing, incoming, as_of), as_of=str(as_of)
            )


def _get_latest_day(table: Table) -> date:
    return date.fromisoformat(table.progress("as_of", str(date.min)))


def get_current_datelists(warehouse: Warehouse) -> DataFrame:
    """Return the datelists with activity bitmasks as of the latest date seen across all users."""
    table = warehouse.table(USER_DATELISTS)
    datelists = table.read().withColumn(
        "date_current", F.lit(str(_get_latest_day(table))).cast("date")
    )
    return activity.add_activity_bitmask(datelists)


def hit_arrays(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain the ``site_hits`` arrays in ``array_metrics``."""
    return create_batch_writer(
        warehouse, _select_user_days(events), "hit_arrays", add_to_hit_arrays
    )


def add_to_hit_arrays(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add a batch's hits to the daily array elements. Overwriting would lose earlier batches."""
    if batch.is_new_to(warehouse.table(ARRAY_METRICS)):
        increments = requests.hit_arrays(requests.daily_hits(batch.rows))
        add_hit_arrays(warehouse, increments, **batch.mark)


def daily_active_users(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain ``daily_active_users``. Requests that arrive too late go to ``late_requests``."""
    return create_batch_writer(
        warehouse, events, "daily_active_users", add_active_users
    )


def add_active_users(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add a batch to ``daily_visitors``, then recompute the totals for the affected dates.

    Lateness is derived from each row, not from a watermark, so batch boundaries do not affect it.
    """
    hits = requests.hits(batch.rows)
    is_too_late = requests.days_late() > ALLOWED_LATENESS_DAYS
    if batch.is_new_to(late_table := warehouse.table(LATE_REQUESTS)):
        late_table.append(hits.filter(is_too_late), **batch.mark)
    visitors_table = warehouse.table(DAILY_VISITORS)
    dau_table = warehouse.table(DAILY_ACTIVE_USERS)
    counts = hits.groupBy("user_id", F.col("day").alias("active_date")).agg(
        F.count_if(~is_too_late).alias("num_hits"),
        F.count_if(is_too_late).alias("late_hits"),
    )
    affected_dates = _increment_counts(visitors_table, counts, batch)
    daily_totals = (
        visitors_table.read(affected_dates)
        .groupBy("active_date")
        .agg(
            F.count_if(F.col("num_hits") > 0).alias("active_users"),
            F.sum("num_hits").alias("num_hits"),
            F.sum("late_hits").alias("late_hits"),
        )
    )
    dau_table.replace_table(
        daily_totals.union(
            dau_table.read().filter(~F.col("active_date").isin(affected_dates))
        )
    )


def distinct_requests(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain ``requests``, a typed and deduplicated table of the request log."""
    return create_batch_writer(
        warehouse, events, "distinct_requests", append_new_requests
    )


def append_new_requests(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append requests that are not yet stored. Duplicates always share a date partition."""
    if batch.is_new_to(quarantine := warehouse.table(REQUEST_QUARANTINE)):
        quarantine.append(requests.get_undated_requests(batch.rows), **batch.mark)
    table = warehouse.table(REQUESTS)
    parsed = (
        batch.rows.select(
            "user_id", parse_strict_timestamp("event_time").alias("event_ts"), "url"
        )
        .filter(F.isnotnull("event_ts"))
        .distinct()
        .withColumn("event_date", F.col("event_ts").cast("date"))
    )
    with temporary(parsed, days=F.collect_set("event_date")) as (incoming, metrics):
        existing = table.read(metrics["days"])
        join_condition = all_of(
            incoming[name].eqNullSafe(existing[name]) for name in REQUESTS.columns
        )
        table.append(
            incoming.join(existing, join_condition, "left_anti").hint(
                "rebalance", "event_date"
            )
        )
