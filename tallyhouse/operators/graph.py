"""A property graph stored as vertex and edge tables, with single-hop queries.

A vertex has an ``identifier`` that is unique within its ``type``. An edge points from a subject
vertex to an object vertex and has an ``edge_type``. Both store their other values as a JSON object
in ``properties``, so records with different schemas can share a table. Stored rows also hold that
object as a VARIANT in ``parsed_properties``. When that column is present, operators skip JSON
parsing and read only the fields they need, which Parquet stores as typed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, to_ddl
from tallyhouse.functions.json_text import json_field, json_object
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.facts import dedupe
from tallyhouse.operators.pairs import PAIRS_PER_TASK, batched_pairs
from tallyhouse.operators.sizing import spread

VERTEX_KEY = ("identifier", "type")
SUBJECT_KEY = ("subject_identifier", "subject_type")
OBJECT_KEY = ("object_identifier", "object_type")
EDGE_KEY = (*SUBJECT_KEY, *OBJECT_KEY, "edge_type")
PARSED_PROPERTIES_COLUMN = "parsed_properties"


class Endpoint(NamedTuple):
    """The column that identifies a vertex, and the vertex's type."""

    column: str
    type: str

    def named(self, id_alias: str, type_alias: str) -> tuple[Column, Column]:
        """Return the identifier, cast to string, and the vertex type under the given aliases."""
        identifier = F.col(self.column).cast("string")
        return identifier.alias(id_alias), F.lit(self.type).alias(type_alias)


def vertices_from_rows(
    df: DataFrame, vertex: Endpoint, properties: Iterable[str]
) -> DataFrame:
    """Build one vertex per row, with the named columns as its properties."""
    return df.select(
        *vertex.named(*VERTEX_KEY), json_object(properties).alias("properties")
    )


def vertices_from_aggregate(
    df: DataFrame, vertex: Endpoint, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Build one vertex per non-null id, with aggregates over the id's rows as its properties."""
    aggregated = (
        df.filter(F.isnotnull(vertex.column))
        .groupBy(vertex.column)
        .agg(*(value.alias(name) for name, value in aggregates.items()))
    )
    return vertices_from_rows(aggregated, vertex, aggregates)


def vertices_from_dimension(
    df: DataFrame,
    vertex: Endpoint,
    properties: Iterable[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Build one vertex per dimension id, deduplicating to the first row by ``order_by``."""
    return vertices_from_rows(dedupe(df, [vertex.column], order_by), vertex, properties)


def edges_from_rows(
    df: DataFrame,
    subject: Endpoint,
    target: Endpoint,
    edge_type: Column,
    properties: Iterable[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one edge per row from ``subject`` to ``target``, passing ``extra_cols`` through."""
    return df.select(
        *subject.named(*SUBJECT_KEY),
        *target.named(*OBJECT_KEY),
        edge_type.alias("edge_type"),
        json_object(properties).alias("properties"),
        *extra_cols,
    )


def build_participation_edges(
    df: DataFrame,
    subject: Endpoint,
    target: Endpoint,
    edge_type: str,
    properties: Iterable[str],
    order_by: Sequence[Column],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one edge per pair of non-null ids, deduplicating to the first row by ``order_by``."""
    id_cols = [subject.column, target.column]
    deduped = dedupe(df.filter(all_not_null(id_cols)), id_cols, order_by)
    return edges_from_rows(
        deduped, subject, target, F.lit(edge_type), properties, extra_cols
    )


def build_cooccurrence_edges(
    members: DataFrame,
    event_col: str,
    entity_col: str,
    group_col: str,
    measure: str,
    distinct_on: Sequence[str] = (),
    key_exprs: Sequence[str] = ("subject_id", "object_id", "same_group"),
    weight_expr: str = "1",
    side: str | None = None,
) -> DataFrame:
    """Aggregate shared events per entity pair, split by whether both were in the same group.

    ``members`` has one row per event and entity. Each pair is listed in one direction, with the
    larger id as ``subject_id`` and the other as ``object_id``. ``same_group`` is false if the
    groups differ or either is null. The totals are ``num_events`` and each entity's summed measure,
    ``subject_total`` and ``object_total``. An event counts only if the two entities have different,
    non-null values in every ``distinct_on`` column.

    ``key_exprs`` are SQL expressions that can map ``subject_id``, ``object_id`` and ``same_group``
    to a target table's key. The output is then partitioned by that key. ``weight_expr`` is an SQL
    expression over the event column that weights each event; -1 retracts it. Because a sum of only
    nulls is null, the non-null measure counts are also returned, as ``subject_known`` and
    ``object_known``.

    ``side`` optionally names a column that identifies a group across events. It does not affect
    the totals, but events between the same groups are then aggregated in one task, so fewer
    subtotals are shuffled.
    """
    comparison_cols = [
        name for name in distinct_on if name not in (entity_col, group_col, measure)
    ]
    pairs, num_pairs = batched_pairs(
        members,
        [event_col],
        entity_col,
        [group_col, measure, *comparison_cols],
        coded=comparison_cols,
        side=side,
    )
    larger = F.col("larger")
    smaller = F.col("smaller")
    for name in distinct_on:
        pairs = pairs.filter(larger[name] != smaller[name])
    keyed_pairs = pairs.withColumns(
        {
            "subject_id": larger[entity_col],
            "object_id": smaller[entity_col],
            "same_group": F.coalesce(
                larger[group_col] == smaller[group_col], F.lit(False)
            ),
        }
    )
    event_weight = F.expr(weight_expr).cast("long")
    measures = {"subject": larger[measure], "object": smaller[measure]}
    metrics = {
        "num_events": event_weight,
        **{
            f"{endpoint}_total": event_weight * value
            for endpoint, value in measures.items()
        },
        **{
            f"{endpoint}_known": F.when(value.isNotNull(), event_weight).otherwise(0)
            for endpoint, value in measures.items()
        },
    }
    # Pre-aggregate each batch within its partition, and keep ids numeric until after the shuffle.
    subtotals = keyed_pairs.groupBy(
        "batch", "subject_id", "object_id", "same_group"
    ).agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    key_cols = [F.expr(sql) for sql in key_exprs]
    partitioned = spread(subtotals.drop("batch"), key_cols, num_pairs, PAIRS_PER_TASK)
    return partitioned.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def get_top_partners(pairs: DataFrame, limit: int) -> DataFrame:
    """Return each entity's ``limit`` most frequent partners.

    ``pairs`` comes from :func:`build_cooccurrence_edges` and is expanded to both directions. Ties
    go to the smaller id. Adds a 1-based ``partner_rank`` and ``num_partners``, the subject's
    partner count before the limit is applied.
    """

    def build_directed_pair(source: str, target: str) -> Column:
        return F.struct(
            F.col(f"{source}_id").alias("subject_id"),
            F.col(f"{target}_id").alias("object_id"),
            "num_events",
            F.col(f"{source}_total").alias("subject_total"),
            F.col(f"{target}_total").alias("object_total"),
        )

    symmetric_pairs = pairs.select(
        F.inline(
            F.array(
                build_directed_pair("subject", "object"),
                build_directed_pair("object", "subject"),
            )
        )
    )
    rank_window = Window.partitionBy("subject_id").orderBy(
        F.desc("num_events"), "object_id"
    )
    # Counting in the same window would stop Spark from applying the rank limit before the shuffle.
    ranked = symmetric_pairs.withColumn(
        "partner_rank", F.row_number().over(rank_window)
    )
    counts = symmetric_pairs.groupBy("subject_id").agg(
        F.count("*").alias("num_partners")
    )
    return ranked.filter(F.col("partner_rank") <= limit).join(counts, "subject_id")


def with_properties(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add the named properties of vertices or edges as columns of the given SQL types."""
    if PARSED_PROPERTIES_COLUMN in df.columns:
        return df.select(
            "*", *(_extract_property(*item) for item in types.items())
        ).drop(PARSED_PROPERTIES_COLUMN)
    parsed = df.withColumn("_parsed", F.from_json("properties", to_ddl(types)))
    return parsed.select(*df.columns, "_parsed.*")


def _extract_property(name: str, sql_type: str = "string") -> Column:
    return F.try_variant_get(PARSED_PROPERTIES_COLUMN, f"$['{name}']", sql_type).alias(
        name
    )


def _get_property_text(df: DataFrame, name: str) -> Column:
    """Return a property as a string, or null if it is missing or null."""
    return (
        _extract_property(name)
        if PARSED_PROPERTIES_COLUMN in df.columns
        else json_field("properties", name)
    )


def _with_text_properties(
    df: DataFrame, props_by_column: Mapping[str, str]
) -> DataFrame:
    """Add the given properties as string columns, parsing the JSON at most once."""
    if PARSED_PROPERTIES_COLUMN in df.columns:
        return df.withColumns(
            {
                column: _extract_property(name)
                for column, name in props_by_column.items()
            }
        )
    return df.select(
        "*",
        F.json_tuple("properties", *props_by_column.values()).alias(*props_by_column),
    )


def count_vertices_by_type(vertices: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each vertex ``type``."""
    return vertices.groupBy("type").agg(F.count("*").alias("row_count"))


def count_edges_by_type(edges: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each edge ``type``."""
    return edges.groupBy(F.col("edge_type").alias("type")).agg(
        F.count("*").alias("row_count")
    )


def _as_endpoint(vertices: DataFrame, endpoint_key: Sequence[str]) -> DataFrame:
    return vertices.withColumnsRenamed(dict(zip(VERTEX_KEY, endpoint_key, strict=True)))


def _max_outgoing(
    vertices: DataFrame, edges: DataFrame, label: str, value: Column, output_col: str
) -> DataFrame:
    """Return the maximum ``value`` per ``label``, aggregating edges by subject before the join."""
    # Referencing the value twice keeps it in a projection, which lets Spark push the field
    # extraction down to the scan.
    max_by_subject = (
        edges.withColumn(output_col, value)
        .groupBy(*SUBJECT_KEY)
        .agg(F.max_by(output_col, output_col).alias(output_col))
    )
    labelled = _as_endpoint(vertices, SUBJECT_KEY).select(
        *SUBJECT_KEY, _get_property_text(vertices, label).alias(label)
    )
    max_by_label = (
        labelled.join(max_by_subject, list(SUBJECT_KEY))
        .groupBy(label)
        .agg(F.max(output_col).alias(output_col))
    )
    return max_by_label.orderBy(F.desc_nulls_first(output_col), label)


def max_edge_text(
    vertices: DataFrame, edges: DataFrame, label: str, prop: str
) -> DataFrame:
    """Return the maximum ``prop`` of outgoing edges, grouped by the vertex property ``label``.

    ``max_<prop>_text`` uses string comparison, so "9" > "30". Sorted descending, nulls first.
    """
    return _max_outgoing(
        vertices, edges, label, _get_property_text(edges, prop), f"max_{prop}_text"
    )


def max_edge_number(
    vertices: DataFrame, edges: DataFrame, label: str, prop: str
) -> DataFrame:
    """Like :func:`max_edge_text`, but compare ``prop`` as an integer and return ``max_<prop>``."""
    int_value = _get_property_text(edges, prop).cast("int")
    return _max_outgoing(vertices, edges, label, int_value, f"max_{prop}")


def build_neighbor_report(
    vertices: DataFrame,
    edges: DataFrame,
    object_type: str,
    label: str,
    ratio: tuple[str, str],
    edge_props: Sequence[str],
) -> DataFrame:
    """Return the edges pointing to ``object_type`` vertices, enriched with subject properties.

    Adds the subject's ``label`` property and the ``ratio`` of two of its numeric properties,
    treating a denominator of 0 as 1. ``edge_props`` are returned as strings.
    """
    vertices_with_props = _with_text_properties(
        vertices, {label: label, "_above": ratio[0], "_below": ratio[1]}
    )
    subjects = _as_endpoint(vertices_with_props, SUBJECT_KEY).select(
        *SUBJECT_KEY, label, safe_divide("_above", "_below").alias("ratio")
    )
    filtered_edges = edges.filter(F.col("object_type") == object_type)
    edges_with_props = _with_text_properties(
        filtered_edges, {name: name for name in edge_props}
    )
    # Edges far outnumber subjects, so use a shuffle hash join to avoid sorting the edges.
    joined = edges_with_props.join(subjects.hint("shuffle_hash"), [*SUBJECT_KEY])
    return joined.select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        label,
        "ratio",
        *edge_props,
    )


def find_dangling_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return distinct edge keys that reference a missing vertex.

    ``subject_missing`` and ``object_missing`` flag which endpoints were not found.
    """
    edge_keys = edges.select(*EDGE_KEY).distinct()
    vertex_keys = vertices.select(*VERTEX_KEY, F.lit(True).alias("_known"))
    for flag_col, endpoint_key in {
        "subject_missing": SUBJECT_KEY,
        "object_missing": OBJECT_KEY,
    }.items():
        joined = edge_keys.join(
            _as_endpoint(vertex_keys, endpoint_key), list(endpoint_key), "left"
        )
        edge_keys = joined.withColumn(flag_col, F.isnull("_known")).drop("_known")
    return edge_keys.filter(F.col("subject_missing") | F.col("object_missing")).select(
        *EDGE_KEY, "subject_missing", "object_missing"
    )
