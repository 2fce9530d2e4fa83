"""Community detection by modularity maximization, with edges weighted by shared groups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.networks.connectivity import (
    build_star_links,
    find_min_reachable_nodes,
)
from tallyhouse.operators.networks.memberships import (
    split_links_and_large_groups,
    compute_strengths,
)
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.operators.skew import SaltedCache, skew_join
from tallyhouse.sources.scratch import MaterializedResult, materialize_with_metrics

# Conventional modularity threshold for significant community structure.
_SIGNIFICANT_MODULARITY = 0.3


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's ``community``, plus a 0-1 move priority (``turn``) if it prefers another."""

    rows: DataFrame
    modularity: Fraction
    first_turn: float | None
    discard: Callable[[], None]


def _keep_higher_modularity(
    held: _CommunityAssignment, rival: _CommunityAssignment
) -> _CommunityAssignment:
    """Return ``rival`` if its modularity is higher, else ``held``, and delete the other's rows."""
    better, worse = (
        (rival, held) if rival.modularity > held.modularity else (held, rival)
    )
    worse.discard()
    return better


def detect_communities(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each node a ``community_id``, the minimum node ID in its community.

    ``seeds`` is the initial assignment: nodes with the same ``region`` start together, and all
    others as singletons. Nodes then move to neighbouring communities until no move increases the
    weighted modularity. If the seed modularity is low, a second search starts from singletons and
    the better result is kept. Disconnected communities are then split, which increases modularity
    further. The result is therefore at least as good as the seeds, and each community is connected.

    Modularity is compared in exact arithmetic, so the result is deterministic. A search stores only
    its best assignment and the current candidate, regardless of the number of iterations.
    """
    seed_label = F.xxhash64(
        F.isnull("region"), "region", F.when(F.isnull("region"), F.col("node"))
    )
    with bounded_tasks(memberships):
        edges, large_groups = split_links_and_large_groups(memberships)
        strengths = (
            edges.selectExpr("node", "0L AS groups", "weight AS strength")
            .union(compute_strengths(large_groups))
            .groupBy("node")
            .agg(F.sum("groups").alias("crowds"), F.sum("strength").alias("strength"))
        )
        best, metrics = materialize_with_metrics(
            strengths.join(seeds, "node", "left").withColumn("community", seed_label),
            volume=F.sum("strength"),
        )
        if metrics["volume"]:
            with SaltedCache(edges, "node") as by_node:
                search = _CommunitySearch(by_node, large_groups, metrics["volume"])
                initial = [search.assess(best)]
                if initial[0].modularity < _SIGNIFICANT_MODULARITY:
                    initial.append(
                        search.assess(best.withColumn("community", F.xxhash64("node")))
                    )
                best = reduce(_keep_higher_modularity, map(search.settle, initial)).rows
        return _split_disconnected_communities(
            best.select("node", "community"), edges, large_groups
        )


def _split_disconnected_communities(
    labels: DataFrame, edges: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Set each node's ``community_id`` to the minimum node reachable within its community."""
    oriented_edges = skew_join(edges.filter("node > neighbour"), labels, ["node"])
    neighbour_labels = labels.withColumnRenamed("node", "neighbour")
    internal_edges = skew_join(
        oriented_edges, neighbour_labels, ["neighbour", "community"], "left_semi"
    )
    subgroups = skew_join(large_groups, labels, ["node"]).withColumn(
        "group", F.struct("group", "community")
    )
    roots = find_min_reachable_nodes(
        internal_edges.select("node", "neighbour").union(build_star_links(subgroups))
    )
    components = labels.join(roots, "node", "left")
    return components.selectExpr("node", "coalesce(neighbour, node) AS community_id")


@dataclass(frozen=True)
class _CommunitySearch:
    """Local search for a community assignment that maximizes modularity.

    ``links`` holds the cached edges, ``crowds`` the memberships of large groups, and ``volume``
    the total strength of all nodes.
    """

    links: SaltedCache
    crowds: DataFrame
    volume: int

    def settle(self, best: _CommunityAssignment) -> _CommunityAssignment:
        """Move nodes between communities until no move increases modularity.

        Simultaneous moves by neighbours can cancel each other's gain. Such an iteration is
        discarded and retried with half as many nodes. A single move always increases modularity,
        so the search terminates.
        """
        move_fraction, iterations = 1.0, count(1)
        while best.first_turn is not None:
            should_move = F.col("turn") <= max(move_fraction, best.first_turn)
            new_community = F.when(should_move, F.col("preferred")).otherwise(
                F.col("community")
            )
            assignment = best.rows.withColumns(
                {"community": new_community, "has_moved": should_move}
            )
            candidate = self.assess(assignment, next(iterations))
            best = _keep_higher_modularity(best, candidate)
            move_fraction = (
                min(1.5 * move_fraction, 1.0)
                if best is candidate
                else move_fraction / 2
            )
        return best

    def assess(self, assignment: DataFrame, iteration: int = 0) -> _CommunityAssignment:
        """Compute the assignment's modularity and each node's ``preferred`` community.

        After iteration 0, only nodes whose preferred community may have changed are re-evaluated.
        """
        volumes = assignment.groupBy(F.col("community").alias("candidate")).agg(
            F.sum("strength").alias("volume")
        )
        volume_stats = volumes.selectExpr(
            "sum(volume::decimal(18) * volume)", "max(volume)"
        )
        sum_squares, max_volume = volume_stats.first()
        active_nodes = self.undecided(assignment, max_volume) if iteration else None
        candidates = skew_join(
            self.ties(assignment, active_nodes), volumes, ["candidate"]
        )

        strength = F.col("strength").cast("decimal(18)")
        is_current = F.col("candidate") == F.col("community")
        edge_weight = F.col("met") - F.when(is_current, F.col("crowds")).otherwise(0)
        volume_without_node = F.col("volume") - F.when(
            is_current, F.col("strength")
        ).otherwise(0)
        gain = (
            edge_weight.cast("decimal(18)") * self.volume
            - strength * volume_without_node
        )
        priority = (
            F.shiftrightunsigned(F.xxhash64("node", F.lit(iteration)), 11) / 2**53
        )
        best_moves = (
            skew_join(candidates, assignment, ["node"])
            .groupBy("node", "crowds", "strength", "community")
            .agg(
                F.max(F.struct(gain, is_current, "candidate"))["candidate"].alias(
                    "preferred"
                ),
                F.max(F.when(is_current, edge_weight)).alias("own_tie"),
                F.max(F.when(~is_current, edge_weight)).alias("rival_tie"),
            )
        )
        if active_nodes is not None:
            inactive = assignment.join(active_nodes, "node", "left_anti")
            inactive = inactive.withColumn("preferred", F.col("community"))
            best_moves = best_moves.union(inactive.select(*best_moves.columns))
        result = MaterializedResult(
            best_moves.withColumn(
                "turn", F.when(F.col("preferred") != F.col("community"), priority)
            ),
            inside=F.sum("own_tie"),
            first_turn=F.min("turn"),
        )
        metrics = result.measured
        modularity = Fraction(metrics["inside"], self.volume) - Fraction(
            int(sum_squares), self.volume**2
        )
        return _CommunityAssignment(
            result.rows, modularity, metrics["first_turn"], result.discard
        )

    def undecided(self, assignment: DataFrame, max_volume: int) -> DataFrame:
        """Return nodes whose edge weights per community may have changed or are nearly tied.

        A community's volume reduces a node's gain by at most its strength times ``max_volume``, so
        every other node is guaranteed to prefer its current community.
        """
        margin = (F.col("own_tie") - F.col("rival_tie")).cast(
            "decimal(18)"
        ) * self.volume
        borderline = assignment.filter(
            margin < F.col("strength").cast("decimal(18)") * max_volume
        )
        affected = self.links.join(
            assignment.filter("has_moved").select("node")
        ).select("neighbour")
        return (
            borderline.select("node")
            .union(affected)
            .union(self.crowds.select("node"))
            .distinct()
        )

    def ties(self, assignment: DataFrame, active_nodes: DataFrame | None) -> DataFrame:
        """Sum the edge weight from each node to each ``candidate`` community, as ``met``.

        Covers ``active_nodes`` if given, otherwise all nodes. A node counts itself once for each
        large group it belongs to.
        """
        labels = assignment.selectExpr("node", "community AS candidate")
        if active_nodes is None:
            edges = self.links.join(labels).withColumn("node", F.col("neighbour"))
        else:
            neighbour_labels = labels.withColumnRenamed("node", "neighbour")
            edges = skew_join(
                self.links.join(active_nodes), neighbour_labels, ["neighbour"]
            )
        counts = (
            skew_join(self.crowds, labels, ["node"])
            .groupBy("group", "candidate")
            .count()
        )
        group_weights = skew_join(self.crowds, counts, ["group"]).select(
            "node", "candidate", "count"
        )
        weights = edges.select("node", "candidate", "weight").union(group_weights)
        return weights.groupBy("node", "candidate").agg(F.sum("weight").alias("met"))
