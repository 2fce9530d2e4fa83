"""Large sparse linear systems, solved with one Spark job per iteration."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConvergenceError
from tallyhouse.sources.scratch import IterationState

Coupling = Callable[[DataFrame], DataFrame]


def solve(
    system: DataFrame, coupling: Coupling, tolerance: Column, max_iterations: int = 1000
) -> DataFrame:
    """Solve ``diagonal * x - coupling(x) = target`` and return x as ``solution`` per ``node``.

    ``system`` has a row per node with its ``diagonal`` and ``target``. ``coupling`` takes a
    ``value`` per node and returns any number of (``node``, ``value``) terms, which are summed.
    The matrix is never built explicitly. It must be symmetric and positive definite.

    Uses the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradient, whose inner
    products can all be collected as observed metrics while the state is written. Iteration stops
    once no residual exceeds the minimum ``tolerance``, an expression that may use ``solution``.
    """
    state = IterationState(
        system.selectExpr(
            "node",
            "double(diagonal) AS diagonal",
            "double(target) AS residual",
            "0d AS solution",
            "0d AS direction",
            "0d AS direction_image",
        )
    )
    residual = F.col("residual")
    preconditioned = residual / F.col("diagonal")
    preconditioned_image = residual - F.col("coupled")
    metric_exprs = {
        "energy": F.sum(residual * preconditioned),
        "curvature": F.sum(preconditioned_image * preconditioned),
        "is_solved": F.coalesce(
            F.max(F.abs(residual)) <= F.min(tolerance), F.lit(True)
        ),
    }
    sum_exprs = [
        F.sum(name).alias(name) for name in (*state.rows.columns[1:], "coupled")
    ]
    current, energy, alpha = state.rows, None, 1.0
    for _ in range(max_iterations):
        terms = coupling(current.select("node", preconditioned.alias("value")))
        combined = current.withColumn("coupled", F.lit(0.0)).unionByName(
            terms.selectExpr("node", "value AS coupled"), allowMissingColumns=True
        )
        metrics = state.advance(
            combined.groupBy("node").agg(*sum_exprs), **metric_exprs
        )
        if metrics["is_solved"]:
            return state.rows.select("node", "solution")
        beta = 0.0 if energy is None else metrics["energy"] / energy
        energy = metrics["energy"]
        alpha = energy / (metrics["curvature"] - beta * energy / alpha)
        direction = preconditioned + beta * F.col("direction")
        direction_image = preconditioned_image + beta * F.col("direction_image")
        current = state.rows.select(
            "node",
            "diagonal",
            (residual - alpha * direction_image).alias("residual"),
            (F.col("solution") + alpha * direction).alias("solution"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise ConvergenceError(
        f"no solution within tolerance after {max_iterations} iterations"
    )
