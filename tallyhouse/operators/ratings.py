"""Win-loss ratings adjusted for strength of schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.linear import solve
from tallyhouse.operators.skew import SaltedCache
from tallyhouse.sources.scratch import materialize


def compute_colley_ratings(
    results: DataFrame, relative_error: float = 0.0009, absolute_error: float = 9e-7
) -> DataFrame:
    """Compute the ``wins``, ``losses`` and Colley ``rating`` of each ``competitor``.

    ``results`` has one row per match, with a ``winner`` and a different ``loser``. The ratings
    solve ``(2 + matches) * rating - sum of opponents' ratings = 1 + (wins - losses) / 2`` (Colley,
    2002). Each rating is accurate to within the larger of the two error tolerances: the matrix is
    diagonally dominant by 2 in every row, so the error is at most half the largest residual.
    """
    outcomes = results.selectExpr(
        "stack(2, winner, loser, 1, loser, winner, 0) AS (node, opponent, won)"
    )
    matchups = materialize(
        outcomes.groupBy("node", "opponent").agg(
            F.count("*").alias("matches"), F.sum("won").alias("wins")
        )
    )
    win_loss_totals = matchups.groupBy("node").agg(
        F.sum("wins").alias("wins"),
        F.sum(F.col("matches") - F.col("wins")).alias("losses"),
    )
    # Solve for the deviation from the mean rating to eliminate the slowest-converging mode.
    linear_system = win_loss_totals.selectExpr(
        "node", "2 + wins + losses AS diagonal", "(wins - losses) / 2 AS target"
    )
    rating = F.col("solution") + 0.5
    tolerance = 2 * F.greatest(relative_error * F.abs(rating), F.lit(absolute_error))
    with SaltedCache(matchups, "node") as cached_matchups:

        def compute_opponent_terms(ratings: DataFrame) -> DataFrame:
            return cached_matchups.join(ratings).selectExpr(
                "opponent AS node", "matches * value AS value"
            )

        solution = solve(linear_system, compute_opponent_terms, tolerance)
    return win_loss_totals.join(solution, "node").select(
        F.col("node").alias("competitor"), "wins", "losses", rating.alias("rating")
    )
