"""Engagement reports, each computed from a single snapshot of users' active date lists.

The daily reports aggregate users by date first and then expand those counts across the calendar.
This avoids a cross join between users and dates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_sequence


def _explode_visits(snapshot: DataFrame) -> DataFrame:
    """Return one row per user and active ``day``.

    ``since`` is the number of days since the previous visit, and ``until`` the days to the next.
    """
    active_days = snapshot.select(
        "*", F.posexplode("dates_active").alias("_position", "day")
    )
    position = F.col("_position")
    return active_days.select(
        "day",
        "date_current",
        F.get("dates_active", 0).alias("first_day"),
        F.datediff("day", F.get("dates_active", position - 1)).alias("since"),
        F.datediff(F.get("dates_active", position + 1), "day").alias("until"),
    )


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def active_users(snapshot: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Return exact ``<name>_users`` counts per ``calendar_date`` for each named trailing window.

    On each date, a user is counted once, through their most recent visit. Each visit counts only
    until the next one, so the result can be computed with a sum instead of a distinct count.
    """
    max_window_days = max(windows.values())
    visit_counts = (
        _explode_visits(snapshot)
        .groupBy(
            "day",
            "date_current",
            F.least("until", F.lit(max_window_days)).alias("lasts"),
        )
        .agg(F.count("*").alias("users"))
    )
    visits_by_age = visit_counts.select(
        "day", "users", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)).alias("age")
    )
    counts = visits_by_age.groupBy(F.date_add("day", "age").alias("calendar_date")).agg(
        *(
            _sum_where(F.col("age") < window_days, "users").alias(f"{name}_users")
            for name, window_days in windows.items()
        )
    )
    date_range = visit_counts.agg(
        date_sequence(F.min("day"), F.max("date_current")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("calendar_date"))
    return date_spine.join(counts, "calendar_date", "left").fillna(0)


def compute_growth_accounting(snapshot: DataFrame) -> DataFrame:
    """Count users in each of the five growth accounting states per ``calendar_date``.

    Active users are new, retained (also active the day before) or resurrected. Inactive users are
    churned (active the day before) or stale.
    """
    daily_counts = (
        _explode_visits(snapshot)
        .groupBy("day", "date_current")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("since")).alias("new"),
            F.count_if(F.col("since") == 1).alias("retained"),
        )
    )
    counts_by_age = daily_counts.select(
        "*",
        F.posexplode(date_sequence("day", "date_current")).alias(
            "age", "calendar_date"
        ),
    )
    is_today = F.col("age") == 0
    is_yesterday = F.col("age") == 1
    active, new, retained = (
        _sum_where(is_today, name) for name in ("active", "new", "retained")
    )
    churned = _sum_where(is_yesterday, "active") - retained
    return counts_by_age.groupBy("calendar_date").agg(
        new.alias("new_users"),
        retained.alias("retained_users"),
        (active - new - retained).alias("resurrected_users"),
        churned.alias("churned_users"),
        (F.sum("new") - active - churned).alias("stale_users"),
    )


def compute_cohort_retention(snapshot: DataFrame) -> DataFrame:
    """Compute retention for each cohort by ``days_since`` its users' first active date."""
    cohort_activity = (
        _explode_visits(snapshot)
        .groupBy(
            "first_day",
            "date_current",
            F.datediff("day", "first_day").alias("days_since"),
        )
        .agg(F.count("*").alias("users"))
    )
    curves = cohort_activity.groupBy("first_day", "date_current").agg(
        F.map_from_entries(F.collect_list(F.struct("days_since", "users"))).alias(
            "curve"
        )
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("date_current", "first_day"))
    cohort_size = F.element_at("curve", F.lit(0))
    num_active = F.coalesce(F.try_element_at("curve", "days_since"), F.lit(0))
    return curves.withColumn("days_since", F.explode(day_offsets)).select(
        F.col("first_day").alias("cohort_date"),
        "days_since",
        cohort_size.alias("cohort_size"),
        num_active.alias("active_users"),
        (num_active / cohort_size).alias("retention"),
    )


def find_activity_streaks(snapshot: DataFrame) -> DataFrame:
    """Find each user's streaks of consecutive active days using array functions, with no shuffle.

    ``is_longest`` marks the user's longest streak (the earliest if tied). ``is_open`` marks a
    streak that ends on the snapshot date.
    """

    def find_streak_boundaries(offset: int) -> Column:
        return F.filter(
            "dates_active",
            lambda day, index: ~F.date_add(day, offset).eqNullSafe(
                F.get("dates_active", index + offset)
            ),
        )

    def build_streak(start: Column, end: Column) -> Column:
        length = F.datediff(end, start) + 1
        return F.struct(
            start.alias("start_date"), end.alias("end_date"), length.alias("num_days")
        )

    streak_lengths = F.col("_runs.num_days")
    return (
        snapshot.withColumn(
            "_runs",
            F.zip_with(
                find_streak_boundaries(-1), find_streak_boundaries(1), build_streak
            ),
        )
        .withColumn(
            "_longest",
            F.array_position(streak_lengths, F.array_max(streak_lengths)) - 1,
        )
        .select("*", F.posexplode("_runs").alias("_position", "_run"))
        .select(
            "user_id",
            "_run.*",
            (F.col("_position") == F.col("_longest")).alias("is_longest"),
            (F.col("_run.end_date") == F.col("date_current")).alias("is_open"),
        )
    )
