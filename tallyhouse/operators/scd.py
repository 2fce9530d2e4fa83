"""Type 2 slowly changing dimensions (SCD2): one row per entity and streak of unchanged values.

The input has at most one row per entity and period, and periods are consecutive integers, so an
entity's window partition is bounded by the number of periods. Interval bounds are inclusive.
Comparisons are null-safe, and a missing period ends a streak. Under these rules a backfill and a
sequence of incremental updates produce the same intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of


@dataclass(frozen=True)
class Scd2Layout:
    """Column names for an SCD2 dimension and its per-period source rows."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str = "start_period"
    end: str = "end_period"
    as_of: str = "as_of"

    @property
    def interval_columns(self) -> tuple[str, ...]:
        """The key, tracked, start and end columns of an interval."""
        return (*self.keys, *self.tracked, self.start, self.end)

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by entity key and ordered by ascending period."""
        return Window.partitionBy(*self.keys).orderBy(self.period)

    def bounds(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the first and last period of a group."""
        return F.min(self.period).alias(self.start), F.max(self.period).alias(self.end)


def add_change_flags(source: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Add ``previous_<column>`` for each tracked column, and a ``change_indicator`` of 0 or 1.

    An entity's first row is not flagged as a change. A row that follows a gap always is.
    """
    entity_window = layout.timeline()
    previous_values = {
        f"previous_{name}": F.lag(name).over(entity_window) for name in layout.tracked
    }
    previous_period = F.lag(layout.period).over(entity_window)
    continues_streak = (previous_period == F.col(layout.period) - 1) & all_of(
        F.col(name).eqNullSafe(previous_values[f"previous_{name}"])
        for name in layout.tracked
    )
    change_indicator = F.when(previous_period.isNull() | continues_streak, 0).otherwise(
        1
    )
    return source.withColumns({**previous_values, "change_indicator": change_indicator})


def add_streak_ids(source: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Add change flags and a ``streak_identifier`` that numbers each entity's streaks from 0."""
    streak_id = F.sum("change_indicator").over(layout.timeline())
    return add_change_flags(source, layout).withColumn("streak_identifier", streak_id)


def backfill_scd2(source: DataFrame, layout: Scd2Layout, as_of: int) -> DataFrame:
    """Build the dimension from all source rows up to and including ``as_of``, in one shuffle."""
    streaks = add_streak_ids(source.filter(F.col(layout.period) <= as_of), layout)
    intervals = streaks.groupBy(*layout.keys, "streak_identifier", *layout.tracked).agg(
        *layout.bounds()
    )
    return intervals.select(*layout.interval_columns, F.lit(as_of).alias(layout.as_of))


def compute_state_spans(source: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Compute the first and last period per entity and state. Spans overlap if a state recurs."""
    return source.groupBy(*layout.keys, *layout.tracked).agg(*layout.bounds())


def compute_scd2_changes(
    dimension: DataFrame, source: DataFrame, layout: Scd2Layout, period: int
) -> DataFrame:
    """Merge the source rows for ``period`` into the previous period's dimension intervals.

    ``change_kind`` classifies each resulting interval:

    - ``historical``: already closed, or its entity has no row in this period;
    - ``unchanged``: previously open and extended to this period;
    - ``changed``: closed or opened by a change in the tracked values;
    - ``new``: opened for an entity that had no open interval.

    Closed intervals, which are most of a mature dimension, pass through without a shuffle.
    """
    keys, tracked = layout.keys, layout.tracked
    is_open = F.col(layout.end) == period - 1
    closed_intervals = dimension.filter(~is_open).select(
        *layout.interval_columns, F.lit("historical").alias("change_kind")
    )
    open_intervals = dimension.filter(is_open).select(
        *keys, F.struct(*tracked).alias("_old"), layout.start
    )
    updates = source.filter(F.col(layout.period) == period).select(
        *keys, F.struct(*tracked).alias("_new")
    )
    old = F.col("_old")
    new = F.col("_new")
    old_start = F.col(layout.start)
    new_start = F.lit(period)

    def build_interval(
        state: Column, start: Column, end: int, change_kind: str
    ) -> Column:
        return F.struct(
            state.alias("_state"),
            start.alias(layout.start),
            F.lit(end).alias(layout.end),
            F.lit(change_kind).alias("change_kind"),
        )

    updated_intervals = (
        F.when(old.isNull(), F.array(build_interval(new, new_start, period, "new")))
        .when(
            new.isNull(),
            F.array(build_interval(old, old_start, period - 1, "historical")),
        )
        .when(
            old.eqNullSafe(new),
            F.array(build_interval(old, old_start, period, "unchanged")),
        )
        .otherwise(
            F.array(
                build_interval(old, old_start, period - 1, "changed"),
                build_interval(new, new_start, period, "changed"),
            )
        )
    )
    merged = open_intervals.join(updates, list(keys), "full").select(
        *keys, F.inline(updated_intervals)
    )
    return closed_intervals.unionByName(merged.select("*", "_state.*").drop("_state"))


def advance_scd2(
    dimension: DataFrame, source: DataFrame, layout: Scd2Layout, period: int
) -> DataFrame:
    """Return the full dimension as of ``period``, updating its previous version incrementally."""
    intervals = compute_scd2_changes(dimension, source, layout, period)
    return intervals.select(*layout.interval_columns, F.lit(period).alias(layout.as_of))


def get_version_as_of(
    intervals: DataFrame, layout: Scd2Layout, as_of: int
) -> DataFrame:
    """Reconstruct the dimension at ``as_of`` from the intervals of that or any later version."""
    started_intervals = intervals.filter(F.col(layout.start) <= as_of)
    as_of_period = F.lit(as_of)
    return started_intervals.withColumns(
        {layout.end: F.least(layout.end, as_of_period), layout.as_of: as_of_period}
    )


def diff_intervals(old: DataFrame, new: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Return intervals found in only one dimension, with an ``action`` of ``remove`` or ``add``."""
    columns = layout.interval_columns
    combined = old.select(*columns, F.lit(-1).alias("_side")).unionByName(
        new.select(*columns, F.lit(1).alias("_side"))
    )
    net_changes = (
        combined.groupBy(*columns)
        .agg(F.sum("_side").alias("_side"))
        .filter(F.col("_side") != 0)
    )
    action = F.when(F.col("_side") > 0, "add").otherwise("remove")
    return net_changes.select(*columns, action.alias("action"))


def apply_interval_diff(
    dimension: DataFrame, diff: DataFrame, layout: Scd2Layout, as_of: int
) -> DataFrame:
    """Apply the removals and additions from :func:`diff_intervals` to the dimension.

    Additions are upserted by entity key and start period, so the operation is idempotent.
    """
    merge_keys = [*layout.keys, layout.start]
    additions = diff.filter(F.col("action") == "add").select(
        *layout.interval_columns, F.lit(as_of).alias(layout.as_of)
    )
    return additions.unionByName(
        dimension.join(diff.select(*merge_keys), merge_keys, "left_anti")
    )


def find_overlapping_intervals(intervals: DataFrame, layout: Scd2Layout) -> DataFrame:
    """Find overlapping interval pairs per entity, earlier first, and count ``shared_periods``."""
    following_window = (
        Window.partitionBy(*layout.keys)
        .orderBy(layout.start, layout.end)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    start = F.col(layout.start)
    end = F.col(layout.end)
    later_intervals = F.collect_list(
        F.struct(start.alias("second_start"), end.alias("second_end"))
    )
    overlaps = intervals.withColumn(
        "_later", later_intervals.over(following_window)
    ).select(
        *layout.keys,
        start.alias("first_start"),
        end.alias("first_end"),
        F.inline(F.filter("_later", lambda interval: interval["second_start"] <= end)),
    )
    overlap_length = F.least("first_end", "second_end") - F.col("second_start") + 1
    return overlaps.withColumn("shared_periods", overlap_length)


def join_state_as_of(
    df: DataFrame, dimension: DataFrame, layout: Scd2Layout, period_col: str
) -> DataFrame:
    """Left-join the tracked values effective at each row's ``period_col``; null if none match."""
    source = df.alias("rows")
    intervals = dimension.alias("intervals")
    keys_match = all_of(
        F.col(f"rows.{key}") == F.col(f"intervals.{key}") for key in layout.keys
    )
    is_effective = F.col(f"rows.{period_col}").between(
        F.col(f"intervals.{layout.start}"), F.col(f"intervals.{layout.end}")
    )
    return source.join(intervals, keys_match & is_effective, "left").select(
        "rows.*", *(f"intervals.{name}" for name in layout.tracked)
    )


def compute_stints(
    entries: DataFrame, key_col: str, value_col: str, date_col: str
) -> DataFrame:
    """Group each entity's distinct entries into runs of one value, ordered by date and then value.

    Unlike an SCD2 streak, a stint continues across gaps, and a date may have several values. The
    columns added are ``stint_number`` (from 1), ``start_date``, ``end_date``, ``num_entries`` and
    ``is_current``.

    An entity's entry count is not bounded by the number of dates, so no window spans all entries.
    Stints are numbered within each day, and a window over daily aggregates supplies the offsets.
    """
    day_window = Window.partitionBy(key_col, date_col).orderBy(value_col)
    entity_window = Window.partitionBy(key_col).orderBy(date_col)
    distinct_entries = entries.select(key_col, date_col, value_col).distinct()
    daily_stats = distinct_entries.groupBy(key_col, date_col).agg(
        F.min(value_col).alias("_first"),
        F.max(value_col).alias("_last"),
        F.count("*").alias("_values"),
    )
    continues_stint = (
        F.col("_first").eqNullSafe(F.lag("_last").over(entity_window)).cast("int")
    )
    offsets = daily_stats.withColumn(
        "_opened", F.col("_values") - continues_stint
    ).select(
        key_col,
        date_col,
        (F.sum("_opened").over(entity_window) - F.col("_values")).alias("_offset"),
        F.sum("_opened").over(Window.partitionBy(key_col)).alias("_stints"),
    )
    stint_number = (F.col("_offset") + F.row_number().over(day_window)).cast("int")
    return (
        distinct_entries.join(offsets, [key_col, date_col])
        .withColumn("stint_number", stint_number)
        .groupBy(key_col, "stint_number", value_col)
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            F.count("*").alias("num_entries"),
            (F.max("_stints") == F.col("stint_number")).alias("is_current"),
        )
    )
