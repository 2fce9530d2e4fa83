"""Cluster rows into archetypes, as an alternative to fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_with_metrics


def assign_archetypes(
    df: DataFrame, measures: Sequence[str], num_clusters: int, num_restarts: int = 3
) -> DataFrame:
    """Add each row's ``archetype``: its k-means cluster on the standardised, non-null ``measures``.

    The restart with the lowest training cost is used. Clusters are numbered from 0 in ascending
    order of their mean of the first measure.
    """
    materialized_df, metrics = materialize_with_metrics(
        df,
        means=F.array(*map(F.avg, measures)),
        spreads=F.array(*map(F.stddev_pop, measures)),
    )
    if not any(metrics["spreads"]):
        return materialized_df.withColumn("archetype", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(
            measures, metrics["means"], metrics["spreads"], strict=True
        )
    )
    features_df = materialized_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    k_means = KMeans(k=num_clusters, maxIter=50, tol=0.01)
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(num_restarts))
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    cluster_means = dict(
        clustered_df.groupBy("prediction").agg(F.avg(measures[0])).collect()
    )
    sorted_clusters = F.lit(sorted(cluster_means, key=cluster_means.get))
    cluster_rank = F.array_position(sorted_clusters, F.col("prediction")) - 1
    return clustered_df.select(*df.columns, cluster_rank.cast("int").alias("archetype"))
