"""Linear models fitted with MLlib and returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import temporary

# Round weights for reproducibility: floating-point sums over partitions vary slightly between runs.
_WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], outcome: Column
) -> Column:
    """Fit an L2-regularized logistic regression and return the probability of Boolean ``outcome``.

    Unless both classes are present in the examples, the result is the Laplace-smoothed base rate.
    """
    with _prepare_training_set(examples, features, outcome) as (training_df, metrics):
        if not metrics["varies"]:
            return F.lit((metrics["total"] + 1) / (metrics["rows"] + 2))
        model = LogisticRegression(
            regParam=1 / metrics["rows"], maxIter=30, tol=1e-5
        ).fit(training_df)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def fit_ridge_regression(
    examples: DataFrame, features: Sequence[Column], outcome: Column
) -> Column:
    """Fit a ridge regression and return the predicted ``outcome``, or 0 without examples."""
    with _prepare_training_set(examples, features, outcome) as (training_df, metrics):
        if not metrics["varies"]:
            return F.lit(metrics["total"] / max(metrics["rows"], 1))
        model = LinearRegression(regParam=1 / metrics["rows"], solver="normal").fit(
            training_df
        )
    return _weighted_sum(features, model.coefficients, model.intercept)


@contextmanager
def _prepare_training_set(
    examples: DataFrame, features: Sequence[Column], outcome: Column
) -> Iterator[tuple[DataFrame, dict]]:
    labelled_df = examples.filter(outcome.isNotNull()).select(
        F.array(*features).cast("array<double>").alias("features"),
        outcome.cast("double").alias("label"),
    )
    metric_exprs = {
        "rows": F.count("*"),
        "total": F.coalesce(F.sum("label"), F.lit(0.0)),
        "varies": F.min("label") < F.max("label"),
    }
    with temporary(labelled_df, **metric_exprs) as (training_df, metrics):
        yield training_df.withColumn(
            "features", array_to_vector(F.col("features"))
        ), metrics


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    total = F.lit(round(intercept, _WEIGHT_DECIMALS))
    for feature, weight in zip(features, weights, strict=True):
        total += round(float(weight), _WEIGHT_DECIMALS) * feature
    return total
