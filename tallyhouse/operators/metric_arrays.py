"""Monthly metric arrays: a month of daily values in one row per user and metric.

The key is ``user_id``, ``month_start`` and ``metric_name``. Element d (1-based) of ``metric_array``
holds day d of the month. New elements are doubles, so that counts stay exact until they are stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import (
    add_elementwise,
    array_or_empty,
    set_array_element,
)
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.skew import full_join_snapshot

METRIC_KEY = ("user_id", "month_start", "metric_name")

_MAX_DAYS_IN_MONTH = 31


def count_daily_hits(
    events: DataFrame, user_col: str, time_col: str, day: date | None = None
) -> DataFrame:
    """Count events as ``num_hits`` per ``user_id`` and ``date_current``, optionally for one day.

    ``time_col`` is a date or timestamp column. Events with a null user or time are dropped.
    """
    dated_events = events.filter(all_not_null([user_col, time_col])).select(
        F.col(user_col).alias("user_id"),
        F.col(time_col).cast("date").alias("date_current"),
    )
    if day is not None:
        dated_events = dated_events.filter(F.col("date_current") == day)
    return dated_events.groupBy("user_id", "date_current").agg(
        F.count("*").alias("num_hits")
    )


def upsert_daily_metric(
    arrays: DataFrame,
    daily: DataFrame,
    metric: str,
    value_col: str,
    day: date,
    pad: bool = True,
) -> DataFrame:
    """Upsert each user's ``value_col`` for ``day`` into that month's arrays for one metric.

    A user with an array but no value gets 0, and other months and metrics pass through. The value
    is written at the day's index, so days can be rerun or loaded out of order. If ``pad`` is false
    it is appended instead, which starts a user's array on the day of their first event.
    """
    is_target = (F.col("month_start") == day.replace(day=1)) & (
        F.col("metric_name") == metric
    )
    updated = upsert_day_into_month(
        arrays.filter(is_target), daily, metric, value_col, day, pad
    )
    return updated.unionByName(arrays.filter(~is_target))


def upsert_day_into_month(
    arrays: DataFrame,
    daily: DataFrame,
    metric: str,
    value_col: str,
    day: date,
    pad: bool = True,
    hashed: bool = False,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert like :func:`upsert_daily_metric` into arrays already filtered to the month and metric.

    ``extra_cols`` are passed through from the day's rows. For ``hashed``, see
    :func:`~tallyhouse.operators.skew.full_join_snapshot`.
    """
    day_values = daily.filter(F.col("date_current") == day).select(
        "user_id", value_col, *extra_cols
    )
    value = F.coalesce(value_col, F.lit(0.0))
    if pad:
        array = set_array_element("metric_array", day.day, value)
    else:
        array = F.concat(array_or_empty("metric_array"), F.array(value))
    return full_join_snapshot(arrays, day_values, ["user_id"], hashed).select(
        "user_id",
        F.lit(day.replace(day=1)).alias("month_start"),
        F.lit(metric).alias("metric_name"),
        array.alias("metric_array"),
        *extra_cols,
    )


def pack_metric_arrays(
    daily: DataFrame, metrics: Mapping[str, str], end_date: Column | None = None
) -> DataFrame:
    """Build arrays from one row per ``user_id`` and ``date_current``, filling missing days with 0.

    ``metrics`` maps each metric name to its value column. An array runs to the earlier of its
    month's end and ``end_date``; without ``end_date`` it ends on the user's last day with data.
    """
    day = F.col("date_current")
    monthly = daily.groupBy("user_id", F.trunc(day, "month").alias("month_start")).agg(
        F.max(day).alias("_last"),
        F.map_from_entries(
            F.collect_list(F.struct(F.dayofmonth(day), F.struct(*metrics.values())))
        ).alias("_days"),
    )
    last_date = (
        F.col("_last")
        if end_date is None
        else F.least(F.last_day("month_start"), end_date)
    )
    indexed = monthly.withColumn(
        "_slots", F.sequence(F.lit(1), F.dayofmonth(last_date))
    )

    def build_metric_struct(name: str, value_col: str) -> Column:
        array = F.transform(
            "_slots",
            lambda i: F.coalesce(F.try_element_at("_days", i)[value_col], F.lit(0.0)),
        )
        return F.struct(F.lit(name).alias("metric_name"), array.alias("metric_array"))

    structs = F.array(
        *(build_metric_struct(name, column) for name, column in metrics.items())
    )
    return indexed.select("user_id", "month_start", F.inline(structs))


def add_arrays(arrays: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert by addition: matching arrays are summed element-wise, and new keys are inserted."""
    deltas = increments.withColumnRenamed("metric_array", "_more")
    return _sum_joined_arrays(full_join_snapshot(arrays, deltas, METRIC_KEY))


def add_to_month(
    arrays: DataFrame, increments: DataFrame, metric: str, month: date
) -> DataFrame:
    """Upsert like :func:`add_arrays` for one month and metric, with ``arrays`` bucketed by user.

    The join neither shuffles nor sorts ``arrays``.
    """
    deltas = increments.select("user_id", F.col("metric_array").alias("_more"))
    joined = full_join_snapshot(arrays, deltas, ["user_id"], hashed=True)
    return _sum_joined_arrays(
        joined.withColumns({"month_start": F.lit(month), "metric_name": F.lit(metric)})
    )


def _sum_joined_arrays(joined: DataFrame) -> DataFrame:
    summed = F.when(F.isnull("_more"), F.col("metric_array")).otherwise(
        add_elementwise("metric_array", "_more")
    )
    return joined.select(*METRIC_KEY, summed.alias("metric_array"))


def pad_arrays_through(arrays: DataFrame, day: date) -> DataFrame:
    """Pad each array with zeros to the end of its month or to ``day``, whichever is earlier."""
    length = (
        F.datediff(F.least(F.last_day("month_start"), F.lit(day)), "month_start") + 1
    )
    array = array_or_empty("metric_array")
    zeros = F.array_repeat(F.lit(0.0), length - F.size(array))
    return arrays.withColumn("metric_array", F.concat(array, zeros))


def _slots_in_month() -> Column:
    days_left = F.datediff(F.last_day("month_start"), "month_start") + 1
    return F.slice("metric_array", 1, days_left)


def _month_total(array_col: str) -> Column:
    """Sum a month's non-null elements, unrolled because higher-order functions lack codegen."""
    return F.expr(
        " + ".join(
            f"coalesce(get({array_col}, {i}), 0d)" for i in range(_MAX_DAYS_IN_MONTH)
        )
    )


def unpack_metric_arrays(arrays: DataFrame) -> DataFrame:
    """Explode to one row per non-null day of the month, with ``month_to_date`` and no shuffle."""
    exploded = arrays.select(
        "*", F.posexplode(_slots_in_month()).alias("_offset", "metric_value")
    )
    return (
        exploded.filter(F.isnotnull("metric_value"))
        .withColumn("_so_far", F.slice("metric_array", 1, F.col("_offset") + 1))
        .select(
            *METRIC_KEY,
            F.date_add("month_start", "_offset").alias("metric_date"),
            "metric_value",
            _month_total("_so_far").alias("month_to_date"),
        )
    )


def compute_daily_totals(arrays: DataFrame) -> DataFrame:
    """Return the sum, value count and positive value count across users per metric and date."""
    return (
        unpack_metric_arrays(arrays)
        .groupBy("metric_name", "metric_date")
        .agg(
            F.sum("metric_value").alias("total_value"),
            F.count("*").alias("num_values"),
            F.count_if(F.col("metric_value") > 0).alias("num_active"),
        )
    )


def compute_month_over_month(arrays: DataFrame) -> DataFrame:
    """Return each array's total, the previous calendar month's total, and their ratio.

    The ratio treats a previous total of 0 as 1. If the previous month has no array, the previous
    total and the ratio are both null.
    """
    trimmed = arrays.withColumn("_slots", _slots_in_month())
    totals = trimmed.select(*METRIC_KEY, _month_total("_slots").alias("month_total"))
    prev_month_window = (
        Window.partitionBy("user_id", "metric_name")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(-1, -1)
    )
    full_month_total = F.when(F.dayofmonth("month_start") == 1, F.col("month_total"))
    compared = totals.withColumn(
        "previous_total", F.max(full_month_total).over(prev_month_window)
    )
    return compared.withColumn("growth", safe_divide("month_total", "previous_total"))
