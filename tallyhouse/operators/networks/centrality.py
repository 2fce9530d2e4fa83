"""PageRank, with edges weighted by the number of groups that two nodes share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.linear import solve
from tallyhouse.operators.networks.memberships import (
    filter_linkable_memberships,
    compute_strengths,
)
from tallyhouse.operators.skew import SaltedCache
from tallyhouse.sources.scratch import materialize_with_metrics


def pagerank(
    memberships: DataFrame, damping: float = 0.85, relative_error: float = 0.0009
) -> DataFrame:
    """Compute each node's PageRank ``score``, scaled to mean 1 and accurate to ``relative_error``.

    Dangling nodes distribute their score evenly over all nodes. The base score that every node gets
    from them and from teleportation has a closed form. On an undirected graph the system is
    symmetric in score per unit of strength (weighted degree), so conjugate gradient needs far fewer
    iterations than the power method. The largest residual as a fraction of the base score bounds
    the relative error of every score.
    """
    strengths, metrics = materialize_with_metrics(
        compute_strengths(memberships),
        unlinked=F.avg((F.col("strength") == 0).cast("int")),
    )
    base_score = (1 - damping) / (1 - damping * (metrics["unlinked"] or 0))
    # A group's sum includes the receiving node's own value; the extra diagonal term cancels it.
    system = strengths.filter("strength > 0").select(
        "node",
        (F.col("strength") + damping * F.col("groups")).alias("diagonal"),
        F.lit(base_score).alias("target"),
    )
    members = filter_linkable_memberships(memberships)
    with SaltedCache(members, "node") as by_node, SaltedCache(
        members, "group"
    ) as by_group:

        def propagate_via_groups(values: DataFrame) -> DataFrame:
            grouped = by_node.join(values).groupBy("group")
            return by_group.join(grouped.agg((damping * F.sum("value")).alias("value")))

        solution = solve(
            system, propagate_via_groups, F.lit(relative_error * base_score)
        )
    score = F.coalesce(F.col("solution") * F.col("strength"), F.lit(base_score))
    return strengths.join(solution, "node", "left").select("node", score.alias("score"))
