"""Database-style constraints for DataFrames: schemas, primary keys, enums and upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import all_not_null, any_of
from tallyhouse.operators.key_filters import prefilter_by_keys, anti_join_on_keys
from tallyhouse.operators.skew import skew_join


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``, dropping any extra columns.

    Casts follow SQL insert rules: a number can be cast to a string, but not the reverse.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    if missing := [name for name in schema.names if name not in actual_types]:
        raise SchemaMismatchError(f"missing columns: {', '.join(missing)}")
    if all(
        actual_types[column.name] == column.dataType.simpleString() for column in schema
    ):
        return df.selectExpr(*(f"`{name}`" for name in schema.names))
    return df.to(schema)


def key_violations(
    df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return the keys that violate a primary key constraint, with ``num_rows`` and reason flags.

    The flags are ``has_null``, ``is_repeated`` and, if the table's ``existing`` rows are given,
    ``is_stored``. Existing rows are prefiltered by key, so few non-matching rows are shuffled.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("num_rows"))
    flags = {"has_null": ~all_not_null(keys), "is_repeated": F.col("num_rows") > 1}
    if existing is not None:
        existing_keys = prefilter_by_keys(existing, df, keys).select(
            *keys, F.lit(True).alias("_stored")
        )
        key_counts = key_counts.join(existing_keys, list(keys), "left")
        flags["is_stored"] = F.isnotnull("_stored")
    return (
        key_counts.withColumns(flags).drop("_stored").filter(any_of(map(F.col, flags)))
    )


class KeyValidator:
    """Detect null and duplicate keys with an observation, without running a separate job.

    Rows are sorted by key and adjacent rows are compared. This needs no extra shuffle if the input
    comes from an aggregation or window over a subset of the key columns.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = keys
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return the same rows with an observation that checks the keys on the first action."""
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(self.keys[0])
        )
        is_rejected = ~all_not_null(self.keys) | (F.col("_copy") > 1)
        example = F.max(F.when(is_rejected, F.to_json(F.struct(*self.keys)))).alias(
            "example"
        )
        return (
            df.withColumn("_copy", row_num)
            .observe(self._observation, example)
            .drop("_copy")
        )

    def examples(self) -> list[str]:
        """Return at most one rejected key, as JSON. Call this after the action has run."""
        return [key for key in self._observation.get.values() if key is not None]


def is_invalid_enum_value(column: str, allowed_values: Sequence[str]) -> Column:
    """Check whether the value is outside ``allowed_values``. Nulls are valid and return false."""
    return F.isnotnull(column) & ~F.col(column).isin(*allowed_values)


def find_enum_violations(
    df: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return rows with invalid enum values, with a ``bad_<column>`` flag per checked column."""
    flags = {
        f"bad_{column}": is_invalid_enum_value(column, allowed)
        for column, allowed in allowed_values.items()
    }
    return df.withColumns(flags).filter(any_of(map(F.col, flags)))


def add_rejection_reason(
    df: DataFrame,
    keys: Sequence[str],
    rejection_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a ``reason`` column stating why a keyed table would reject each row, or null if valid.

    The first matching reason is used: ``null_key``, then the names in ``rejection_rules``, then
    ``repeated_key``, which means the row shares its key with another otherwise valid row.
    """
    reason = F.when(~all_not_null(keys), "null_key")
    for name, condition in (rejection_rules or {}).items():
        reason = reason.when(condition, name)
    validated = df.withColumn("reason", reason)
    duplicate_keys = key_violations(validated.filter(F.isnull("reason")), keys).select(
        *keys, "is_repeated"
    )
    return skew_join(validated, duplicate_keys, keys, "left").select(
        *df.columns,
        F.coalesce("reason", F.when(F.col("is_repeated"), "repeated_key")).alias(
            "reason"
        ),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Insert the source's new keys, overwrite ``update_cols`` on matches and keep other rows.

    By default, matched rows take all source values, including nulls. A duplicate source key fails
    the job because the update would be ambiguous. Unmatched target rows are not shuffled, but the
    source is read several times.
    """
    value_cols = [name for name in target.columns if name not in keys]
    error_message = F.concat(
        F.lit("upsert source repeats the key "), F.to_json(F.struct(*keys))
    )
    unique_row = F.when(F.count("*") > 1, F.raise_error(error_message)).otherwise(
        F.first(F.struct(*value_cols))
    )
    incoming = (
        source.groupBy(*keys).agg(unique_row.alias("_row")).select(*keys, "_row.*")
    )
    if update_cols is not None and (
        preserved_cols := [name for name in value_cols if name not in update_cols]
    ):
        stored = F.col("_stored")
        preserved_values = prefilter_by_keys(target, source, keys).select(
            *keys, F.struct(*preserved_cols).alias("_stored")
        )
        incoming = incoming.join(preserved_values, list(keys), "left").withColumns(
            {
                name: F.when(stored.isNull(), F.col(name)).otherwise(stored[name])
                for name in preserved_cols
            }
        )
    return anti_join_on_keys(target, source, keys).unionByName(incoming.drop("_stored"))


def replace_groups(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace all target rows whose key appears in the source with the source rows.

    If there are few keys, Spark broadcasts them and the target is not shuffled. Pass them as
    ``affected_keys`` to avoid computing an expensive source twice.
    """
    keys_to_replace = (source if affected_keys is None else affected_keys).select(*keys)
    merged = target.join(keys_to_replace, list(keys), "left_anti").unionByName(source)
    return merged.selectExpr(*(f"`{name}`" for name in target.columns))
