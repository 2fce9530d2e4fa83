"""Date lists and bitmasks that store a user's activity history in one compact row.

A date list has a ``user_id``, the distinct ``dates_active`` in ascending order, and the snapshot's
``date_current``. Events are deduplicated to one row per user and day before any list is built, so
even the most active user's list has at most one entry per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_or_empty, sorted_union
from tallyhouse.functions.bits import dates_to_bitmask, count_active_days
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import date_sequence
from tallyhouse.operators.key_filters import prefilter_by_keys
from tallyhouse.operators.skew import full_join_snapshot


def get_daily_active_users(
    events: DataFrame, user_column: str, time_column: str, day: date | None = None
) -> DataFrame:
    """Return distinct ``user_id`` (as a string) and ``active_date`` pairs, optionally for one day.

    ``time_column`` is a date or timestamp column. Events with a null user or time are dropped.
    """
    daily_activity = events.filter(all_not_null([user_column, time_column])).select(
        F.col(user_column).alias("user_id"),
        F.col(time_column).cast("date").alias("active_date"),
    )
    if day is not None:
        daily_activity = daily_activity.filter(F.col("active_date") == day)
    return daily_activity.distinct().withColumn(
        "user_id", F.col("user_id").cast("string")
    )


def build_datelists(daily_activity: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the snapshot for ``as_of`` from :func:`get_daily_active_users` rows.

    ``as_of`` defaults to the latest active date.
    """
    if as_of is not None:
        daily_activity = daily_activity.filter(F.col("active_date") <= as_of)
    datelists = daily_activity.groupBy("user_id").agg(
        F.sort_array(F.collect_list("active_date")).alias("dates_active")
    )
    return datelists.withColumn(
        "date_current",
        _latest_date_subquery(datelists) if as_of is None else F.lit(as_of),
    )


def _latest_date_subquery(datelists: DataFrame) -> Column:
    """Return the latest active date as a scalar subquery.

    It reuses the shuffle of ``datelists``, so the events are not scanned again.
    """
    return datelists.agg(F.max(F.array_max("dates_active"))).scalar()


def advance_datelists(
    previous_snapshot: DataFrame,
    daily_activity: DataFrame,
    day: date,
    hashed: bool = False,
) -> DataFrame:
    """Advance the previous snapshot to ``day`` with that day's :func:`get_daily_active_users` rows.

    For ``hashed``, see :func:`~tallyhouse.operators.skew.full_join_snapshot`.
    """
    active_today = daily_activity.filter(F.col("active_date") == day)
    extended_dates = F.concat(array_or_empty("dates_active"), F.array("active_date"))
    dates = F.when(F.isnull("active_date"), F.col("dates_active")).otherwise(
        extended_dates
    )
    return full_join_snapshot(
        previous_snapshot, active_today, ["user_id"], hashed
    ).select("user_id", dates.alias("dates_active"), F.lit(day).alias("date_current"))


def merge_datelists(
    existing_df: DataFrame, incoming_df: DataFrame, as_of: date, hashed: bool = False
) -> DataFrame:
    """Merge two snapshots, whose dates may interleave, into the snapshot for ``as_of``.

    For ``hashed``, see :func:`~tallyhouse.operators.skew.full_join_snapshot`.
    """
    incoming_dates = incoming_df.select("user_id", F.col("dates_active").alias("_more"))
    return full_join_snapshot(existing_df, incoming_dates, ["user_id"], hashed).select(
        "user_id",
        sorted_union("dates_active", "_more").alias("dates_active"),
        F.lit(as_of).alias("date_current"),
    )


def compute_datelist_corrections(
    snapshot: DataFrame, incoming_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the rows to upsert into the snapshots for ``days``, given the incoming date lists.

    ``snapshot`` is the snapshot for the last of these days. Earlier snapshots hold prefixes of its
    lists, so they need not be read. A user's rows change from their earliest new date onward, and
    a user with no new dates produces no rows.
    """
    existing_df = prefilter_by_keys(snapshot, incoming_df, ["user_id"])
    existing_dates = existing_df.select(
        "user_id", F.col("dates_active").alias("_known")
    )
    merged_df = incoming_df.join(existing_dates, "user_id", "left").select(
        "user_id",
        sorted_union("_known", "dates_active").alias("_dates"),
        F.array_min(F.array_except("dates_active", array_or_empty("_known"))).alias(
            "_first_unknown"
        ),
    )
    snapshot_dates = F.lit(list(days)).cast("array<date>")
    stale_dates = F.filter(snapshot_dates, lambda day: day >= F.col("_first_unknown"))
    cumulative_dates = F.filter("_dates", lambda day: day <= F.col("date_current"))
    return merged_df.withColumn("date_current", F.explode(stale_dates)).select(
        "user_id", cumulative_dates.alias("dates_active"), "date_current"
    )


def backfill_datelists(snapshot: DataFrame) -> DataFrame:
    """Return a snapshot plus all earlier daily snapshots, from each user's first active date."""
    next_active_date = F.get("dates_active", F.col("_position") + 1)
    end_date = F.coalesce(F.date_sub(next_active_date, 1), "date_current")
    return (
        snapshot.select("*", F.posexplode("dates_active").alias("_position", "_day"))
        .withColumns(
            {
                "dates_active": F.slice("dates_active", 1, F.col("_position") + 1),
                "_days": date_sequence("_day", end_date),
            }
        )
        .select("user_id", "dates_active", F.explode("_days").alias("date_current"))
    )


def build_activity_calendar(snapshot: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``is_active`` for each user and ``calendar_date`` from ``start`` through ``end``."""
    calendar_df = snapshot.withColumn(
        "calendar_date", F.explode(date_sequence(F.lit(start), F.lit(end)))
    )
    is_active = F.array_contains("dates_active", F.col("calendar_date"))
    return calendar_df.select(
        "user_id",
        "calendar_date",
        F.coalesce(is_active, F.lit(False)).alias("is_active"),
    )


def add_activity_bitmask(
    snapshot: DataFrame,
    days: int = 31,
    include_as_of: bool = True,
    name: str = "activity_mask",
) -> DataFrame:
    """Add a bitmask of the ``days`` days ending on ``date_current``, without a join or shuffle.

    The leftmost of the 32 bits is ``date_current``. If ``include_as_of`` is false, that day is
    dropped and the other days shift one bit to the left.
    """
    offset_days = 0 if include_as_of else 1
    mask = dates_to_bitmask(
        "dates_active", F.date_sub("date_current", offset_days), days - offset_days
    )
    return snapshot.withColumn(name, mask)


def add_activity_flags(
    df: DataFrame, windows: Mapping[str, int], mask_column: str = "activity_mask"
) -> DataFrame:
    """Add ``active_days_<days>`` and ``is_<name>_active`` for each named trailing window."""
    counts = {
        f"active_days_{days}": count_active_days(mask_column, days)
        for days in windows.values()
    }
    flags = {
        f"is_{name}_active": count_active_days(mask_column, days) > 0
        for name, days in windows.items()
    }
    return df.withColumns({**counts, **flags})
