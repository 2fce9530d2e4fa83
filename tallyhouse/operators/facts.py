"""Fact table operators: grain checks, deduplication, column typing and reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.text import clock_to_minutes, contains_marker
from tallyhouse.operators.skew import add_row_numbers, skew_join


@dataclass(frozen=True)
class FactLayout:
    """The columns of a fact table: ``dims`` to filter by and ``measures`` to aggregate.

    Each is read directly from the source unless it is defined in ``markers`` (flags for markers
    in text, keyed by text column), ``durations`` (minutes parsed from an ``MM:SS`` column) or
    ``derived`` (SQL expressions).
    """

    dims: Sequence[str]
    measures: Sequence[str]
    markers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    durations: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Return the keys that have more than one row, with the row count in ``copies``.

    If ``count_col`` is given, only rows where that column is not null are counted.
    """
    filtered = df if count_col is None else df.filter(F.isnotnull(count_col))
    return (
        filtered.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``row_num`` within each key and sort by it descending, so duplicates come first."""
    return add_row_numbers(df, keys, order_by, "row_num").orderBy(
        F.desc("row_num"), *keys
    )


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key. For deterministic results, ``order_by`` must break all ties.

    Spark also applies the per-key limit before the shuffle, so a heavily duplicated key shuffles
    only one row per input partition.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_num)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def enrich_and_dedupe(
    detail: DataFrame,
    header: DataFrame,
    join_key: str,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Join detail rows to their headers, then keep the first row per key.

    ``keys`` may include header columns. Detail rows with no matching header are dropped.
    """
    return dedupe(skew_join(detail, header, [join_key]), keys, order_by)


def add_marker_flags(
    df: DataFrame, text_col: str, markers: Mapping[str, str]
) -> DataFrame:
    """Add a Boolean column per entry in ``markers``, true if ``text_col`` contains that marker."""
    return df.withColumns(
        {name: contains_marker(text_col, marker) for name, marker in markers.items()}
    )


def parse_duration_minutes(
    df: DataFrame, text_col: str, output_col: str = "minutes", strict: bool = True
) -> DataFrame:
    """Parse ``MM:SS`` into fractional minutes. Malformed values raise, or are null if not strict."""
    return df.withColumn(output_col, clock_to_minutes(text_col, strict))


def select_fact_columns(
    df: DataFrame, layout: FactLayout, also: Sequence[str] = ()
) -> DataFrame:
    """Select the layout's columns as ``dim_<name>`` and ``m_<name>``, passing ``also`` through."""
    for text_col, markers in layout.markers.items():
        df = add_marker_flags(df, text_col, markers)
    for name, text_col in layout.durations.items():
        df = parse_duration_minutes(df, text_col, name, strict=False)
    return df.selectExpr(
        *(f"{layout.derived.get(name, name)} AS dim_{name}" for name in layout.dims),
        *(f"{layout.derived.get(name, name)} AS m_{name}" for name in layout.measures),
        *also,
    )


def build_fact(
    detail: DataFrame,
    header: DataFrame,
    join_key: str,
    keys: Sequence[str],
    order_by: Sequence[Column],
    layout: FactLayout,
) -> DataFrame:
    """Build a fact table with one row per key from raw details and headers, dropping null keys."""
    deduped = enrich_and_dedupe(detail, header, join_key, keys, order_by).filter(
        all_not_null(keys)
    )
    return select_fact_columns(deduped, layout)


def join_dimension(
    fact: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str
) -> DataFrame:
    """Inner join a fact table to a dimension, with the dimension's columns first.

    Duplicate dimension keys fan out the matching fact rows. Spark broadcasts the dimension if it
    is small enough, and otherwise shuffles and splits hot keys.
    """
    return dimension.join(fact, dimension[dimension_key] == fact[fact_key])


def flag_rate(
    df: DataFrame, keys: Sequence[str], flag_col: str, totals: Sequence[str] = ()
) -> DataFrame:
    """Compute ``num_rows``, ``num_flagged`` and ``flag_rate`` per key, highest rate first.

    Each column in ``totals`` is also summed, as ``total_<column>``.
    """
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("num_rows"),
        *(F.sum(name).alias(f"total_{name}") for name in totals),
        F.count_if(flag_col).alias("num_flagged"),
    )
    rates = counts.withColumn("flag_rate", F.col("num_flagged") / F.col("num_rows"))
    # Most rates are 0. Breaking ties by key avoids skewed partitions in the sort.
    return rates.orderBy(F.desc("flag_rate"), *keys)


def compute_flag_rate_by_segment(
    df: DataFrame, keys: Sequence[str], segment_col: str, flag_col: str, measure: str
) -> DataFrame:
    """Compute :func:`flag_rate` per key and segment, along with the sum of ``measure``."""
    return flag_rate(df, [*keys, segment_col], flag_col, totals=[measure])


def compute_rollups(
    df: DataFrame, grains: Mapping[str, Sequence[str]], totals: Mapping[str, Column]
) -> DataFrame:
    """Compute additive aggregates at several named grains. Columns outside a grain are null.

    Rows are pre-aggregated to the finest common grain, so the grouping sets replicate only those
    subtotals for each grain.
    """
    group_cols = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )
    pre_aggregated = df.groupBy(*group_cols).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    grain_label = F.lit(None)
    for name, grain in grains.items():
        grouping_mask = int(
            "".join("0" if column in grain else "1" for column in group_cols), 2
        )
        grain_label = F.when(F.grouping_id() == grouping_mask, name).otherwise(
            grain_label
        )
    rollups = pre_aggregated.groupingSets(
        [list(grain) for grain in grains.values()], *group_cols
    ).agg(grain_label.alias("grain"), *(F.sum(name).alias(name) for name in totals))
    return rollups.select("grain", *group_cols, *totals)
