"""Triangle counting and k-core decomposition. Both are defined on distinct edges."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.networks.memberships import (
    symmetrise_links,
    compute_degrees,
    filter_linkable_memberships,
    links,
    nodes,
)
from tallyhouse.operators.skew import ROWS_PER_TASK, skew_join, compute_task_count
from tallyhouse.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

# Pickle this module's UDFs by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def triangles(memberships: DataFrame) -> DataFrame:
    """Compute each node's ``degree``, ``triangles`` and local ``clustering`` coefficient.

    Nodes with the same groups are collapsed into one equivalence class, weighted by its size.
    Triangles with two or more nodes in one class are counted in closed form, so a large group whose
    members have no other groups is very cheap to process.
    """
    node_classes, classes = _group_equivalent_nodes(
        filter_linkable_memberships(memberships)
    )
    edges = materialize(links(skew_join(memberships, classes, ["node"], "left_semi")))
    neighbour_weights = classes.selectExpr(
        "node AS neighbour", "weight AS other_weight"
    )
    neighbour_stats = (
        skew_join(symmetrise_links(edges), neighbour_weights, ["neighbour"])
        .groupBy("node")
        .agg(
            F.count("*").alias("links"),
            F.sum("other_weight").alias("outside"),
            F.expr("sum(other_weight * (other_weight - 1) div 2)").alias(
                "outside_twins"
            ),
        )
    )
    classes = materialize(classes.join(neighbour_stats, "node", "left").fillna(0))
    class_stats = classes.join(
        _count_cross_class_triangles(edges, classes), "node", "left"
    ).selectExpr(
        "fold",
        "weight - 1 + outside AS degree",
        "(weight - 1) * (weight - 2) div 2 + (weight - 1) * outside + outside_twins"
        " + coalesce(across, 0) AS triangles",
    )
    max_triangles = F.col("degree") / 2 * (F.col("degree") - 1)
    return (
        nodes(memberships)
        .join(
            skew_join(node_classes, class_stats, ["fold"]).drop("fold"), "node", "left"
        )
        .fillna(0, ["degree", "triangles"])
        .withColumn(
            "clustering",
            F.coalesce(F.try_divide("triangles", max_triangles), F.lit(0.0)),
        )
    )


def _group_equivalent_nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's equivalence class, and each class's minimum node and size (``weight``).

    The class key, ``fold``, is a 128-bit hash of the node's groups.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
        for half in ("low", "high")
    )
    node_classes = materialize(
        members.groupBy("node").agg(F.struct(*hashes).alias("fold"))
    )
    classes = node_classes.groupBy("fold").agg(
        F.min("node").alias("node"), F.count("*").alias("weight")
    )
    return node_classes, classes


def _count_cross_class_triangles(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the triangles each class's representative forms with two other classes, as ``across``.

    Each edge is oriented towards its higher-degree endpoint, so a class has at most sqrt(2 * edges)
    successors. The common successors of an edge's endpoints close its triangles. Both endpoints
    count the size of that intersection, and counts for the third vertices are aggregated map-side.
    """
    dst_attrs = classes.selectExpr(
        "node AS neighbour", "struct(links, node, weight) AS far"
    )
    src_attrs = classes.selectExpr("node", "struct(links, node, weight) AS near")
    endpoints = skew_join(
        skew_join(edges, src_attrs, ["node"]), dst_attrs, ["neighbour"]
    )
    # Few classes have weight > 1. Encode them as strings, which Spark intersects by hashing.
    extra_weight_sql = (
        "if(high.weight > 1, concat(high.node, ':', high.weight - 1), NULL)"
    )
    successors = materialize(
        endpoints.selectExpr("least(near, far) AS low", "greatest(near, far) AS high")
        .groupBy("low.node", "low.weight")
        .agg(
            F.collect_list("high.node").alias("above"),
            F.expr(f"collect_list({extra_weight_sql}) AS heavy"),
        )
    )
    oriented_edges = successors.selectExpr("struct(*) AS low", "explode(above) AS node")
    intersections = skew_join(oriented_edges, successors, ["node"]).selectExpr(
        "low.node AS low",
        "low.weight AS low_weight",
        "node",
        "weight",
        "array_intersect(low.above, above) AS tops",
        "aggregate(array_intersect(low.heavy, heavy), 0L,"
        " (total, top) -> total + bigint(substring_index(top, ':', -1))) AS surplus",
    )
    vertices = intersections.withColumn(
        "top_weight", F.size("tops") + F.col("surplus")
    ).selectExpr(
        "low_weight",
        "weight",
        "top_weight",
        "posexplode(concat(array(low, node), tops)) AS (corner, node)",
    )
    count_sql = """CASE corner WHEN 0 THEN weight * top_weight WHEN 1 THEN low_weight * top_weight
        ELSE low_weight * weight END"""
    return vertices.groupBy("node").agg(F.sum(F.expr(count_sql)).alias("across"))


def compute_core_numbers(
    memberships: DataFrame,
    locality: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute each node's ``degree`` and ``core_number``, the largest k whose k-core contains it.

    Each estimate starts at the node's degree and is lowered to the h-index of its neighbours'
    estimates until convergence (Montresor, De Pellegrini and Miorandi, 2013). One update can start
    a long cascade, so nodes are partitioned into blocks, and each iteration runs every block to
    convergence in its own task with external estimates held fixed. External neighbours are
    aggregated to counts per estimate, so even a supernode adds few rows to a task. After the first
    iteration, only blocks adjacent to a decreased estimate are recomputed.

    ``locality`` optionally maps nodes to a ``region`` that contains most of their edges. It reduces
    the number of iterations and does not change the result.
    """
    edges, metrics = materialize_with_metrics(links(memberships), links=F.count("*"))
    node_attrs = compute_degrees(edges)
    order = ["node"]
    if locality is not None:
        node_attrs = node_attrs.join(locality, "node", "left")
        order = ["region", "node"]
    num_partitions = compute_task_count(
        memberships.sparkSession, 2 * metrics["links"], rows_per_task
    )
    node_attrs = materialize(
        _assign_blocks(node_attrs, order, num_partitions, rows_per_task)
    )
    directed_edges = materialize(
        symmetrise_links(edges)
        .join(node_attrs.select("node", "block"), "node")
        .join(
            node_attrs.selectExpr("node AS neighbour", "block AS other_block"),
            "neighbour",
        )
        .selectExpr("block", "node", "neighbour", "block = other_block AS is_inside")
    )
    state = IterationState(node_attrs.selectExpr("block", "node", "degree AS estimate"))
    estimates = _settle_blocks(_build_block_rows(state.rows, directed_edges))
    while state.advance(estimates, fell=F.count_if("fell"))["fell"]:
        estimates = _refine_unconverged_blocks(state.rows, directed_edges)
    core_numbers = state.rows.selectExpr("node", "int(estimate) AS core_number")
    return (
        nodes(memberships)
        .join(node_attrs.select("node", "degree"), "node", "left")
        .join(core_numbers, "node", "left")
        .fillna(0, ["degree", "core_number"])
    )


def _assign_blocks(
    degrees: DataFrame, order: list[str], num_partitions: int, rows_per_task: int
) -> DataFrame:
    """Assign each node a task-sized ``block``, splitting range partitions by cumulative degree."""
    partitioned = materialize(
        degrees.repartitionByRange(num_partitions, *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    offset = F.sum("degree").over(Window.partitionBy("range").orderBy(*order)) - F.col(
        "degree"
    )
    block = F.floor(offset / rows_per_task) * num_partitions + F.col("range")
    return partitioned.select("node", "degree", block.alias("block"))


# Block row kinds. ``value`` holds, respectively, the node's own estimate, the ID of a neighbour in
# the same block, or an estimate shared by ``weight`` of its neighbours outside the block.
_OWN, _INSIDE, _OUTSIDE = range(3)


def _build_block_rows(estimates: DataFrame, edges: DataFrame) -> DataFrame:
    external = (
        edges.where("NOT is_inside")
        .join(
            estimates.selectExpr("node AS neighbour", "estimate AS value"), "neighbour"
        )
        .groupBy("block", "node", "value")
        .agg(F.count("*").alias("weight"), F.lit(_OUTSIDE).alias("kind"))
    )
    internal = edges.where("is_inside").select(
        "block", "node", "neighbour", F.lit(1), F.lit(_INSIDE)
    )
    node_rows = estimates.select("block", "node", "estimate", F.lit(1), F.lit(_OWN))
    return external.union(internal).union(node_rows)


def _settle_blocks(block_rows: DataFrame) -> DataFrame:
    schema = "block long, node long, estimate long, fell boolean"
    return block_rows.groupBy("block").applyInPandas(_converge_block, schema)


def _refine_unconverged_blocks(estimates: DataFrame, edges: DataFrame) -> DataFrame:
    updated_nodes = estimates.where("fell").selectExpr("node AS neighbour")
    affected_edges = edges.where("NOT is_inside").join(
        updated_nodes, "neighbour", "left_semi"
    )
    # Safe to broadcast: one row per block, so at most the number of tasks in an iteration.
    stale_blocks = F.broadcast(affected_edges.select("block").distinct())
    unchanged = estimates.join(stale_blocks, "block", "left_anti").withColumn(
        "fell", F.lit(False)
    )
    stale_rows = _build_block_rows(estimates, edges).join(
        stale_blocks, "block", "left_semi"
    )
    return _settle_blocks(stale_rows).unionByName(unchanged)


def _converge_block(block: pd.DataFrame) -> pd.DataFrame:
    node_rows = block[block.kind == _OWN].sort_values("node")
    edges = block[block.kind != _OWN]
    node_ids = node_rows.node.to_numpy()
    estimate = node_rows.value.to_numpy(copy=True)
    node = np.searchsorted(node_ids, edges.node)
    weight = edges.weight.to_numpy()
    neighbour_estimate = edges.value.to_numpy(copy=True)
    is_internal = (edges.kind == _INSIDE).to_numpy()
    neighbour = np.searchsorted(node_ids, neighbour_estimate[is_internal])
    while True:
        neighbour_estimate[is_internal] = estimate[neighbour]
        support = np.bincount(
            node, weight * (neighbour_estimate >= estimate[node]), len(node_ids)
        )
        is_stale = (support < estimate)[node]
        if not is_stale.any():
            return node_rows[["block", "node"]].assign(
                estimate=estimate, fell=estimate < node_rows.value
            )
        stale_nodes, h_index = _compute_h_indexes(
            node[is_stale], neighbour_estimate[is_stale], weight[is_stale]
        )
        estimate[stale_nodes] = h_index


def _compute_h_indexes(
    node: np.ndarray, estimate: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the weighted h-index of each.

    The h-index is the largest h such that estimates of at least h have total weight at least h.
    """
    order = np.lexsort((-estimate, node))
    estimate, weight = estimate[order], weight[order]
    unique_nodes, starts, counts = np.unique(
        node[order], return_index=True, return_counts=True
    )
    cum_weight = np.cumsum(weight)
    node_cum_weight = cum_weight - np.repeat((cum_weight - weight)[starts], counts)
    return unique_nodes, np.maximum.reduceat(
        np.minimum(estimate, node_cum_weight), starts
    )
