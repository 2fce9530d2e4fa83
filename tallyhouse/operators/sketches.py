"""Approximate aggregations that shuffle only fixed-size sketches.

A scan with many tasks produces too many partial sketches for one task to merge. Sketches of raw
rows are therefore merged in two stages: within buckets of partitions, and then across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import date_sequence

# With 2^14 entries, both theta and HyperLogLog sketches have a standard error of about 0.8%.
_LG_NOMINAL_ENTRIES = 14

_NUM_BUCKETS = 512


def _lane() -> Column:
    return (F.spark_partition_id() % _NUM_BUCKETS).alias("_lane")


def build_daily_sketches(events: DataFrame, user_col: str, date_col: str) -> DataFrame:
    """Build one theta ``sketch`` of users per ``active_date``.

    A sketch retains the smallest user hashes, so event order and duplicates do not affect it.
    """
    return (
        events.groupBy(F.col(date_col).alias("active_date"), _lane())
        .agg(F.theta_sketch_agg(user_col, _LG_NOMINAL_ENTRIES).alias("sketch"))
        .groupBy("active_date")
        .agg(F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES).alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Estimate ``<name>_users`` per ``calendar_date`` for each named trailing window."""
    day_offsets = F.sequence(F.lit(0), F.lit(max(windows.values()) - 1))

    def estimate_window_users(window_days: int) -> Column:
        sketch_in_window = F.when(F.col("age") < window_days, F.col("sketch"))
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_in_window, _LG_NOMINAL_ENTRIES)
        )

    estimates = (
        sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("active_date", "age").alias("calendar_date"))
        .agg(
            *(
                estimate_window_users(days).alias(f"{name}_users")
                for name, days in windows.items()
            )
        )
    )
    date_range = sketches.agg(
        date_sequence(F.min("active_date"), F.max("active_date")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("calendar_date"))
    return date_spine.join(estimates, "calendar_date", "left").fillna(0)


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return ``num_values`` and each named quantile per key, accurate to within ``rank_error``."""
    accuracy = math.ceil(1 / rank_error)
    summaries = df.groupBy(*keys).agg(
        F.count(value_col).alias("num_values"),
        F.percentile_approx(value_col, list(quantiles.values()), accuracy).alias(
            "_found"
        ),
    )
    quantile_columns = (
        F.get("_found", index).alias(name) for index, name in enumerate(quantiles)
    )
    return summaries.select(*keys, "num_values", *quantile_columns)


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], item_col: str, share: float, error: float
) -> DataFrame:
    """Find the items making up at least ``share`` of a key's ``num_rows``, with their ``est_rows``.

    No item below ``share - error`` is reported, and each estimate is within ``error * num_rows``.
    A frequent-items sketch with m counters has an error of at most 3.5 / m times the row count.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    max_items = math.ceil(1 / (share - error))
    num_counters = F.lit(max(math.ceil(8 / error), max_items))
    partial_sketches = df.groupBy(*keys, _lane()).agg(
        F.call_function("approx_top_k_accumulate", F.col(item_col), num_counters).alias(
            "_sketch"
        ),
        F.count("*").alias("num_rows"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("_sketch"), num_counters
    )
    summaries = partial_sketches.groupBy(*keys).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, F.lit(max_items)).alias(
            "_top"
        ),
        F.sum("num_rows").alias("num_rows"),
    )
    top_items = summaries.select(
        *keys, F.inline("_top").alias(item_col, "est_rows"), "num_rows"
    )
    return top_items.filter(
        F.col("est_rows") >= F.col("num_rows") * (share - error / 2)
    )


def profile_candidate_keys(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Profile the completeness and uniqueness of each named ``candidate`` key in a single pass.

    ``num_rows`` counts rows with no null key column and ``null_rows`` counts the rest.
    ``est_keys`` is the approximate distinct count of the non-null keys.
    """

    def build_partial_stats(columns: Sequence[str]) -> Column:
        has_key = all_not_null(columns)
        return F.struct(
            F.count_if(has_key).alias("num_rows"),
            F.count_if(~has_key).alias("null_rows"),
            F.hll_sketch_agg(
                F.when(has_key, F.xxhash64(*columns)), _LG_NOMINAL_ENTRIES
            ).alias("sketch"),
        )

    def merge_partial_stats(name: str) -> Column:
        stats = F.col(name)
        return F.struct(
            F.lit(name).alias("candidate"),
            *(
                F.zeroifnull(F.sum(stats[metric])).alias(metric)
                for metric in ("num_rows", "null_rows")
            ),
            F.hll_sketch_estimate(F.hll_union_agg(stats["sketch"])).alias("est_keys"),
        )

    partial_stats = df.groupBy(_lane()).agg(
        *(build_partial_stats(candidates[name]).alias(name) for name in candidates)
    )
    profiles = partial_stats.agg(
        F.array(*map(merge_partial_stats, candidates)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))
