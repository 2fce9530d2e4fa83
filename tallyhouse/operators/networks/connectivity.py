"""Connected components, shortest paths and neighbourhood size estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.networks.memberships import (
    filter_linkable_memberships,
    split_links_and_large_groups,
    nodes,
)
from tallyhouse.operators.sizing import bounded_tasks, assign_batches, spread
from tallyhouse.operators.skew import SaltedCache, skew_join, compute_task_count
from tallyhouse.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

# HyperLogLog with 2^11 registers has a standard error of about 2.3%.
_REACH_REGISTER_BITS = 11
# A task sorts one sketch of up to 2 KB for each of its edges.
_SKETCHES_PER_TASK = 100_000


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` (its minimum reachable node) and ``component_size``.

    Each group is first replaced by a star centred on its minimum node.
    """
    stars = find_min_reachable_nodes(
        build_star_links(filter_linkable_memberships(memberships))
    )
    labelled = (
        nodes(memberships)
        .join(stars, "node", "left")
        .selectExpr("node", "coalesce(neighbour, node) AS component_id")
    )
    sizes = stars.groupBy(F.col("neighbour").alias("component_id")).agg(
        (F.count("*") + 1).alias("component_size")
    )
    components = skew_join(labelled, sizes, ["component_id"], "left").fillna(
        1, "component_size"
    )
    return components.select("node", "component_id", "component_size")


def build_star_links(members: DataFrame) -> DataFrame:
    """Build an edge to each group's minimum node (``neighbour``) from each other ``node`` in it."""
    hubs = members.groupBy("group").agg(F.min("node").alias("neighbour"))
    edges = skew_join(members, hubs, ["group"]).filter("node != neighbour")
    return edges.select("node", "neighbour")


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return one edge from each ``node`` to its minimum reachable node, as ``neighbour``.

    Input edges must point from a ``node`` to a smaller ``neighbour``. Large-star and small-star
    steps (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014) rewire them towards smaller
    nodes until every component is one star. The edge count never grows, and the number of
    iterations scales with the logarithm of a component's size, not with its diameter.
    """
    state = IterationState(edges.select("node", "neighbour").distinct())
    # A step can only drop an edge or decrease its endpoints, so unchanged totals imply convergence.
    metric_exprs = {
        "links": F.count("*"),
        "ends": F.expr("sum(node::decimal(20) + neighbour)"),
    }
    prev_metrics = None
    metrics = state.advance(state.rows, **metric_exprs)
    while metrics != prev_metrics:
        # There may be far fewer edges than the session's shuffle partitions are sized for.
        num_partitions = compute_task_count(edges.sparkSession, metrics["links"])
        rewired = _small_star(_large_star(state.rows, num_partitions), num_partitions)
        prev_metrics = metrics
        metrics = state.advance(rewired.coalesce(num_partitions), **metric_exprs)
    return state.rows


def _find_min_neighbours(edges: DataFrame, num_partitions: int) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("neighbour").alias("lowest"))
        .coalesce(num_partitions)
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges, num_partitions).withColumnRenamed(
        "node", "neighbour"
    )
    joined = skew_join(edges, min_neighbours, ["neighbour"], "left")
    return joined.selectExpr("node", "coalesce(lowest, neighbour) AS neighbour")


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges, _find_min_neighbours(edges, num_partitions), ["node"])
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def compute_shortest_paths(memberships: DataFrame, source: int | None) -> DataFrame:
    """Compute each node's distance in ``hops`` from ``source``, or null if it is unreachable.

    ``via`` is the node's smallest predecessor on a shortest path. Uses breadth-first search. Edges
    are undirected, so only the last two levels need to be checked for visited nodes.
    """
    members = filter_linkable_memberships(memberships)
    source_node = nodes(memberships.filter(F.col("node") == F.lit(source)))
    frontier = source_node.selectExpr("node", "0 AS hops", "bigint(NULL) AS via")
    levels = []
    with SaltedCache(members, "node") as by_node, SaltedCache(
        members, "group"
    ) as by_group:
        while True:
            level, metrics = materialize_with_metrics(frontier, nodes=F.count("*"))
            levels.append(level)
            if not metrics["nodes"]:
                break
            frontier_groups = by_node.join(level.select("node")).groupBy("group")
            candidates = by_group.join(frontier_groups.agg(F.min("node").alias("via")))
            frontier = (
                candidates.groupBy("node")
                .agg(F.lit(len(levels)).alias("hops"), F.min("via").alias("via"))
                .join(reduce(DataFrame.union, levels[-2:]), "node", "left_anti")
            )
    return nodes(memberships).join(reduce(DataFrame.union, levels), "node", "left")


def estimate_reach(memberships: DataFrame, hops: int) -> DataFrame:
    """Estimate ``est_reach``, the number of nodes within ``hops`` of each node, including itself.

    Each node holds a HyperLogLog sketch of its neighbourhood, and each hop merges the sketches of
    its neighbours (Boldi, Rosa and Vigna, 2011). Nearby nodes are batched into the same task, so a
    sketch is shuffled once per batch. Sketches in large groups are pre-aggregated per group.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")

    def build_sketch(column: str) -> Column:
        return F.hll_sketch_agg(column, _REACH_REGISTER_BITS).alias("sketch")

    union_agg = F.hll_union_agg("sketch").alias("sketch")
    recipient_sql = "explode(listeners) AS node"
    with bounded_tasks(memberships):
        links, large_groups = split_links_and_large_groups(memberships)
        size = links.count()
        recipients = materialize(_batch_recipients(links, size))

        def merge_sketches(
            node_sketches: DataFrame, group_sketches: DataFrame
        ) -> DataFrame:
            member_sketches = skew_join(large_groups, group_sketches, ["group"]).select(
                "node", "sketch"
            )
            return node_sketches.union(member_sketches).groupBy("node").agg(union_agg)

        neighbours = recipients.selectExpr(recipient_sql, "neighbour").groupBy("node")
        sketches = merge_sketches(
            neighbours.agg(build_sketch("neighbour")),
            large_groups.groupBy("group").agg(build_sketch("node")),
        )
        for _ in range(hops - 1):
            messages = recipients.join(
                sketches.withColumnRenamed("node", "neighbour"), "neighbour"
            )
            sketches = merge_sketches(
                spread(messages, ["batch"], size, _SKETCHES_PER_TASK).selectExpr(
                    recipient_sql, "sketch"
                ),
                skew_join(large_groups, sketches, ["node"])
                .groupBy("group")
                .agg(union_agg),
            )
        return materialize(
            sketches.selectExpr("node", "hll_sketch_estimate(sketch) AS est_reach")
        )


def _batch_recipients(links: DataFrame, size: int) -> DataFrame:
    """Collect the nodes adjacent to each ``neighbour`` as ``listeners``, per ``batch``.

    Nearby nodes are batched together, keyed by the node reached by following the minimum neighbour
    twice.
    """
    parents = links.groupBy("node").agg(
        F.min("neighbour").alias("via"), F.count("*").alias("size")
    )
    parents = materialize(parents)
    locality_keys = skew_join(
        parents, parents.selectExpr("node AS via", "via AS home"), ["via"]
    )
    keyed_links = skew_join(links, locality_keys.select("node", "home"), ["node"])
    batched = assign_batches(
        keyed_links, locality_keys, ["node", "neighbour"], _SKETCHES_PER_TASK
    )
    partitioned = spread(batched, ["batch"], size, _SKETCHES_PER_TASK)
    return partitioned.groupBy("batch", "neighbour").agg(
        F.collect_list("node").alias("listeners")
    )
