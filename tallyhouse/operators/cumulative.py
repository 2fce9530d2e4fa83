"""Cumulative dimensions: one row per entity and period, holding the entity's history to date.

The history is an array with one struct per active period, oldest first, so historical queries can
read a single snapshot without a join or an aggregation. Periods are consecutive integers. Source
rows with the same key and period are assumed to be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_or_empty, sorted_union
from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.numbers import safe_divide, tier
from tallyhouse.operators.sizing import spread
from tallyhouse.operators.skew import full_join_snapshot

_SNAPSHOT_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class CumulativeLayout:
    """Column names for a cumulative dimension and its source rows."""

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    measures: tuple[str, ...]
    period: str
    history: str = "history"
    as_of: str = "as_of"

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of a snapshot."""
        return (*self.keys, *self.attributes, self.history, self.as_of)

    def element(self) -> Column:
        """Build a history element from a source row's period and measures."""
        return F.struct(self.period, *self.measures)

    def first(self, field: str) -> Column:
        """Return ``field`` from the earliest history element."""
        return F.try_element_at(self.history, F.lit(1))[field]

    def latest(self, field: str) -> Column:
        """Return ``field`` from the latest history element."""
        return F.try_element_at(self.history, F.lit(-1))[field]


def get_period_bounds(df: DataFrame, period: ColumnOrName) -> DataFrame:
    """Return one row with ``first_period``, ``last_period`` and the null count ``undated_rows``."""
    return df.select(as_column(period).alias("period")).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(F.isnull("period")).alias("undated_rows"),
    )


def get_snapshot(
    df: DataFrame, as_of: str, period: Any, where: Column | None = None
) -> DataFrame:
    """Return the snapshot for ``period``, optionally filtered by ``where``."""
    snapshot = df.filter(F.col(as_of) == period)
    return snapshot if where is None else snapshot.filter(where)


def advance_snapshot(
    previous: DataFrame,
    rows: DataFrame,
    layout: CumulativeLayout,
    period: int,
    hashed: bool = False,
) -> DataFrame:
    """Build the snapshot for ``period`` from the previous snapshot and the period's source rows.

    New entities start a history, existing ones append to it and inactive ones are carried
    forward. Each attribute is updated unless its new value is null. For ``hashed``, see
    :func:`~tallyhouse.operators.skew.full_join_snapshot`.
    """
    incoming_struct = F.struct(layout.element().alias("_element"), *layout.attributes)
    incoming = (
        rows.filter(F.col(layout.period) == period)
        .select(*layout.keys, layout.period, *layout.measures, *layout.attributes)
        .distinct()
        .select(*layout.keys, incoming_struct.alias("_new"))
    )
    new_row = F.col("_new")
    updated_history = F.concat(
        array_or_empty(layout.history), F.array(new_row["_element"])
    )
    return full_join_snapshot(previous, incoming, layout.keys, hashed).select(
        *layout.keys,
        *(F.coalesce(new_row[name], name).alias(name) for name in layout.attributes),
        F.when(new_row.isNull(), F.col(layout.history))
        .otherwise(updated_history)
        .alias(layout.history),
        F.lit(period).alias(layout.as_of),
    )


def build_snapshot(
    rows: DataFrame, layout: CumulativeLayout, start: int, end: int
) -> DataFrame:
    """Build only the ``end`` snapshot in one shuffle, equivalent to advancing from ``start``."""
    latest_attributes = [
        F.max_by(name, F.when(F.isnotnull(name), F.col(layout.period))).alias(name)
        for name in layout.attributes
    ]
    return _build_histories(rows, layout, start, end, latest_attributes).withColumn(
        layout.as_of, F.lit(end)
    )


def backfill_snapshots(
    rows: DataFrame,
    layout: CumulativeLayout,
    start: int,
    end: int,
    attributes: Literal["greatest", "latest"] = "greatest",
) -> DataFrame:
    """Build all snapshots from each entity's first period through ``end``, with bounded task sizes.

    With ``greatest``, every snapshot uses each attribute's maximum over all periods. With
    ``latest``, it uses the latest non-null value to date, matching :func:`advance_snapshot`.

    Only full histories are shuffled. Each history prefix is then used for the snapshots from its
    last period until the entity's next active period. An initial pass over the keys estimates the
    entity count, so the histories can be split into enough partitions for the output size.
    """
    if attributes == "greatest":
        attribute_aggs = _max_attribute_exprs(layout)
        attribute_cols = layout.attributes
    elif attributes == "latest":
        versions = F.sort_array(
            F.collect_set(F.struct(layout.period, *layout.attributes))
        )
        versions_to_date = F.slice("_versions", 1, F.col("_length"))
        attribute_aggs = [versions.alias("_versions")]
        attribute_cols = [
            F.try_element_at(F.array_compact(versions_to_date[name]), F.lit(-1)).alias(
                name
            )
            for name in layout.attributes
        ]
    else:
        raise ValueError(
            f"attributes must be 'greatest' or 'latest', not {attributes!r}"
        )
    next_active_period = F.get(layout.history, "_length")[layout.period]
    histories = spread(
        _build_histories(rows, layout, start, end, attribute_aggs),
        layout.keys,
        _estimate_max_snapshot_rows(rows, layout, start, end),
        _SNAPSHOT_ROWS_PER_TASK,
    )
    prefix_lengths = F.explode(F.sequence(F.lit(1), F.size(layout.history)))
    prefixes = histories.withColumn("_length", prefix_lengths).select(
        *layout.keys,
        *attribute_cols,
        F.slice(layout.history, 1, F.col("_length")).alias(layout.history),
        F.coalesce(next_active_period - 1, F.lit(end)).alias("_until"),
    )
    periods = F.explode(F.sequence(layout.latest(layout.period), "_until", F.lit(1)))
    return prefixes.withColumn(layout.as_of, periods).drop("_until")


def _estimate_max_snapshot_rows(
    rows: DataFrame, layout: CumulativeLayout, start: int, end: int
) -> int:
    """Estimate the backfill row count, assuming every entity is present from ``start``."""
    in_range = rows.filter(F.col(layout.period).between(start, end))
    [num_entities] = in_range.agg(
        F.approx_count_distinct(F.struct(*layout.keys))
    ).first()
    return num_entities * (end - start + 1)


def _build_histories(
    rows: DataFrame,
    layout: CumulativeLayout,
    start: int,
    end: int,
    attributes: list[Column],
) -> DataFrame:
    """Aggregate to one row per entity, deduplicating each period's elements before the shuffle."""
    history = F.sort_array(F.collect_set(layout.element())).alias(layout.history)
    in_range = rows.filter(F.col(layout.period).between(start, end))
    return in_range.groupBy(*layout.keys).agg(*attributes, history)


def _max_attribute_exprs(layout: CumulativeLayout) -> list[Column]:
    return [F.max(name).alias(name) for name in layout.attributes]


def merge_rows(
    snapshot: DataFrame, rows: DataFrame, layout: CumulativeLayout, start: int, end: int
) -> DataFrame:
    """Merge new rows from any period with the latest ``snapshot`` and return the affected entities.

    Each entity gets its full history and maximum attribute values, as a backfill would produce.
    ``first_added`` is the earliest period in its new rows. ``first_changed`` is the period of its
    earliest affected snapshot, which is its first snapshot if an attribute's maximum increased.
    """
    attributes = F.struct(*layout.attributes)
    history = layout.history
    existing = snapshot.select(
        *layout.keys, attributes.alias("_was"), F.col(history).alias("_known")
    )
    merged_attributes = {
        name: F.greatest(name, F.col("_was")[name]) for name in layout.attributes
    }
    first_changed = F.when(attributes == F.col("_was"), F.col("first_added"))
    return (
        _build_histories(rows, layout, start, end, _max_attribute_exprs(layout))
        .withColumn("first_added", layout.first(layout.period))
        .join(existing, list(layout.keys), "left")
        .withColumns({**merged_attributes, history: sorted_union(history, "_known")})
        .withColumn(
            "first_changed", first_changed.otherwise(layout.first(layout.period))
        )
        .drop("_was", "_known")
    )


def reconstruct_source_rows(snapshot: DataFrame, layout: CumulativeLayout) -> DataFrame:
    """Like :func:`flatten_history`, but include the snapshot's attributes in every row."""
    return snapshot.select(*layout.keys, *layout.attributes, F.inline(layout.history))


def get_static_attributes(rows: DataFrame, layout: CumulativeLayout) -> DataFrame:
    """Return one row per entity with the maximum of each attribute, computed independently."""
    return rows.groupBy(*layout.keys).agg(*_max_attribute_exprs(layout))


def build_entity_period_spine(
    rows: DataFrame, layout: CumulativeLayout, start: int, end: int
) -> DataFrame:
    """Return one row per entity and period in ``[start, end]``, from the entity's first period."""
    first_periods = rows.groupBy(*layout.keys).agg(F.min(layout.period).alias("_first"))
    periods = F.sequence(F.greatest("_first", F.lit(start)), F.lit(end), F.lit(1))
    return first_periods.filter(F.col("_first") <= end).select(
        *layout.keys, F.explode(periods).alias(layout.period)
    )


def classify_tiers(
    snapshots: DataFrame,
    layout: CumulativeLayout,
    measure: str,
    thresholds: Mapping[str, float],
    default: str,
    name: str = "tier",
) -> DataFrame:
    """Add a tier based on the latest active period, so inactive entities keep their last tier."""
    return snapshots.withColumn(name, tier(layout.latest(measure), thresholds, default))


def add_recency(
    snapshots: DataFrame, layout: CumulativeLayout, name: str = "periods_idle"
) -> DataFrame:
    """Add the number of periods since the entity was last active, and ``is_active`` (true if 0)."""
    periods_idle = F.col(layout.as_of) - layout.latest(layout.period)
    return snapshots.withColumns({name: periods_idle, "is_active": periods_idle == 0})


def explode_history(snapshot: DataFrame, layout: CumulativeLayout) -> DataFrame:
    """Explode the history into one struct per row, with its 1-based ``position``."""
    elements = snapshot.select(
        *layout.keys, F.posexplode(layout.history).alias("position", layout.history)
    )
    return elements.withColumn("position", F.col("position") + 1)


def flatten_history(snapshot: DataFrame, layout: CumulativeLayout) -> DataFrame:
    """Flatten the history to the source grain: one row per element, with its fields as columns."""
    return snapshot.select(*layout.keys, F.inline(layout.history))


def get_first_and_latest_values(
    snapshot: DataFrame, layout: CumulativeLayout, measure: str
) -> DataFrame:
    """Return each entity's ``first_<measure>`` and ``latest_<measure>``. Nulls are not skipped."""
    return snapshot.select(
        *layout.keys,
        layout.first(measure).alias(f"first_{measure}"),
        layout.latest(measure).alias(f"latest_{measure}"),
    )


def rank_by_growth(
    snapshot: DataFrame, layout: CumulativeLayout, measure: str
) -> DataFrame:
    """Sort entities by ``growth``, the latest value divided by the first.

    A first value of 0 is treated as 1. The order is descending, with nulls first.
    """
    growth = safe_divide(layout.latest(measure), layout.first(measure))
    entity_growth = snapshot.select(*layout.keys, growth.alias("growth"))
    return entity_growth.orderBy(F.desc_nulls_first("growth"), *layout.keys)
