"""Derive graph nodes, links and link weights from group memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.pairs import event_pairs
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Groups with more members than this are never expanded into pairwise links.
_MOST_LINKED_MEMBERS = 32


def nodes(memberships: DataFrame) -> DataFrame:
    """Return every distinct ``node``, including isolated nodes."""
    return memberships.select("node").distinct()


def filter_linkable_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships with a non-null ``group``, since only those can produce links."""
    return memberships.filter(F.isnotnull("group")).select("node", "group")


def links(memberships: DataFrame) -> DataFrame:
    """Return distinct links, directed from the larger ``node`` to the smaller ``neighbour``."""
    pairs = event_pairs(filter_linkable_memberships(memberships), ["group"], "node")
    return pairs.selectExpr(
        "larger.node AS node", "smaller.node AS neighbour"
    ).distinct()


def symmetrise_links(directed_links: DataFrame) -> DataFrame:
    """Return each link in both directions."""
    return directed_links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def split_links_and_large_groups(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized links of small groups and the memberships of large groups.

    Each linked pair has one row per direction, from ``node`` to ``neighbour``, whose ``weight`` is
    the number of small groups they share. Every node also has a self-loop of weight 0.
    """
    members = filter_linkable_memberships(memberships)
    large_group_sizes = (
        members.groupBy("group").count().filter(F.col("count") > _MOST_LINKED_MEMBERS)
    )
    large_groups, metrics = materialize_with_metrics(
        large_group_sizes.select("group"), groups=F.count("*")
    )
    large_group_members = members.limit(0)
    if metrics["groups"]:
        large_group_members = materialize(
            skew_join(members, large_groups, ["group"], "left_semi")
        )
        members = skew_join(members, large_groups, ["group"], "left_anti")
    sorted_nodes = F.sort_array(F.collect_list("node")).alias("roster")
    # Groups with the same smallest node share most links, so co-locating them lets partial
    # aggregation combine those links before the shuffle.
    directed_links = (
        members.repartition("group")
        .groupBy("group")
        .agg(sorted_nodes)
        .selectExpr("roster", "roster[0] AS smallest")
        .hint("rebalance", "smallest")
        .selectExpr("roster", "posexplode(roster) AS (smaller, node)")
        .selectExpr("node", "explode(slice(roster, 1, smaller)) AS neighbour")
        .groupBy("node", "neighbour")
        .count()
    )
    weighted_links = directed_links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        "count AS weight",
    )
    self_loops = nodes(memberships).selectExpr(
        "node", "node AS neighbour", "0L AS weight"
    )
    return materialize(weighted_links.union(self_loops)), large_group_members


def compute_degrees(directed_links: DataFrame) -> DataFrame:
    """Compute the ``degree`` of each node that has at least one link."""
    return (
        symmetrise_links(directed_links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"))
    )


def compute_strengths(memberships: DataFrame) -> DataFrame:
    """Compute each node's ``groups`` count and ``strength`` (degree weighted by shared groups)."""
    peer_counts = (
        filter_linkable_memberships(memberships)
        .groupBy("group")
        .agg((F.count("*") - 1).alias("others"))
    )
    return (
        skew_join(memberships, peer_counts, ["group"], "left")
        .groupBy("node")
        .agg(
            F.count("others").alias("groups"),
            F.coalesce(F.sum("others"), F.lit(0)).alias("strength"),
        )
    )
