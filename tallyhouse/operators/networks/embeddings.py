"""Node embeddings that give similar vectors to nodes with similar neighbourhoods."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.sizing import bounded_tasks, assign_batches, spread
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize

# A task sorts one vector for each of its memberships.
_VECTORS_PER_TASK = 150_000


def embeddings(
    memberships: DataFrame,
    dimensions: int = 64,
    hop_weights: Sequence[float] = (1.0, 1.0, 1.0),
) -> DataFrame:
    """Compute a unit-length ``embedding`` per node from memberships with a positive ``weight``.

    Uses fast random projection (FastRP; Chen, Sultan, Tian, Chen and Skiena, 2019). Each group
    starts with a random sign vector derived from its hash. For each entry of ``hop_weights``, nodes
    take the weighted mean of their groups' vectors, and groups that of their members' vectors. The
    hops are then averaged using ``hop_weights``. The dot product of two embeddings approximates the
    similarity of random walks from the two nodes. There is no centralized model, and the cost is
    linear in the number of memberships.

    Nodes with similar groups are batched into the same task. A group's vector is shuffled once per
    batch, and node vectors are aggregated map-side before they are shuffled back.
    """
    # Replace a null group with a singleton group, so that isolated nodes also get a vector.
    singleton_group = F.when(F.isnull("group"), F.col("node").cast("string"))
    members = memberships.withColumn("group", F.xxhash64("group", singleton_group))
    random_signs = _build_vector_expr(
        "if(xxhash64(group, {axis}) < 0, -1d, 1d)", dimensions
    )
    mean = _build_vector_expr(
        "sum(vector[{axis}] * weight) / sum(weight)", dimensions
    ).alias("vector")
    with bounded_tasks(memberships):
        size = memberships.count()
        recipients = materialize(_batch_recipients(members, size))
        messages, hop_vectors = recipients, []
        for weight in hop_weights:
            partitioned = spread(messages, ["batch"], size, _VECTORS_PER_TASK)
            if not hop_vectors:
                partitioned = partitioned.withColumn("vector", random_signs)
            exploded = partitioned.select(
                "batch", "group", "vector", F.inline("listeners")
            )
            means = exploded.groupBy("batch", "node").agg(
                mean, _collect_weighted_list("group", "groups")
            )
            vectors = materialize(_normalise_vectors(means))
            hop_vectors.append(
                vectors.select("node", "vector", F.lit(weight).alias("weight"))
            )
            centroids = (
                vectors.select("vector", F.inline("groups")).groupBy("group").agg(mean)
            )
            messages = recipients.join(centroids, "group")
        combined = _normalise_vectors(
            reduce(DataFrame.union, hop_vectors).groupBy("node").agg(mean)
        )
        return materialize(
            combined.selectExpr("node", "vector::array<float> AS embedding")
        )


def _collect_weighted_list(column: str, alias: str) -> Column:
    return F.collect_list(F.struct(column, "weight")).alias(alias)


def _batch_recipients(members: DataFrame, size: int) -> DataFrame:
    """Collect the members of each ``group`` as weighted ``listeners``, per ``batch``.

    Nearby nodes are batched together by a locality key, ``home``: the minimum group ID that shares
    a member with the node's highest-weight group.
    """
    node_groups = materialize(
        members.groupBy("node").agg(
            _collect_weighted_list("group", "groups"),
            F.count("*").alias("size"),
            F.min("group").alias("smallest"),
            F.max_by("group", F.struct("weight", "group")).alias("heaviest"),
        )
    )
    candidates = node_groups.selectExpr("explode(groups.group) AS heaviest", "smallest")
    locality_keys = materialize(
        candidates.groupBy("heaviest").agg(F.min("smallest").alias("home"))
    )
    keyed_nodes = skew_join(node_groups, locality_keys, ["heaviest"])
    batched = assign_batches(keyed_nodes, keyed_nodes, ["node"], _VECTORS_PER_TASK)
    return (
        spread(batched, ["batch"], size, _VECTORS_PER_TASK)
        .select("batch", "node", F.inline("groups"))
        .groupBy("batch", "group")
        .agg(_collect_weighted_list("node", "listeners"))
    )


def _build_vector_expr(template: str, dimensions: int) -> Column:
    """Build an array of one SQL expression per ``{axis}``; higher-order functions lack codegen."""
    return F.expr(
        f"array({', '.join(template.format(axis=axis) for axis in range(dimensions))})"
    )


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    def divide_by_norm(sum_squares: Column) -> Column:
        return F.transform("vector", lambda x: safe_divide(x, F.sqrt(sum_squares)))

    unit_vector = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
    )
    return vectors.withColumn("vector", unit_vector)
