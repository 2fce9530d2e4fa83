"""Forecast each player's points per game for the next season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_mean
from tallyhouse.functions.numbers import tier
from tallyhouse.models.regression import fit_ridge_regression
from tallyhouse.plans.players import CAREER_LAYOUT, LOWEST_CLASS, SCORING_THRESHOLDS


def forecast_points(snapshot: DataFrame) -> DataFrame:
    """Return ``predicted_pts`` and ``predicted_class`` for the season after the snapshot.

    Only players with non-null points in the snapshot's season are included. Training examples come
    from the snapshot itself: every prefix of a history whose next season is also known. The target
    is the change from ``last_pts``, so without examples the model predicts no change.
    """
    careers = snapshot.withColumn(
        CAREER_LAYOUT.history,
        F.filter(CAREER_LAYOUT.history, lambda season: season["pts"].isNotNull()),
    )
    last_pts = CAREER_LAYOUT.latest("pts")
    last_season = CAREER_LAYOUT.latest("season")
    examples = (
        careers.select(
            CAREER_LAYOUT.history,
            F.posexplode(CAREER_LAYOUT.history).alias("before", "next"),
        )
        .withColumn(
            CAREER_LAYOUT.history, F.slice(CAREER_LAYOUT.history, 1, F.col("before"))
        )
        .filter(F.col("next.season") == last_season + 1)
    )
    predicted_change = fit_ridge_regression(
        examples, _build_features(), F.col("next.pts") - last_pts
    )
    forecasts = careers.filter(last_season == F.col(CAREER_LAYOUT.as_of)).select(
        *CAREER_LAYOUT.keys,
        last_pts.alias("last_pts"),
        F.greatest(last_pts + predicted_change, F.lit(0.0)).alias("predicted_pts"),
    )
    predicted_class = tier("predicted_pts", SCORING_THRESHOLDS, LOWEST_CLASS)
    return forecasts.withColumn("predicted_class", predicted_class)


def _build_features() -> list[Column]:
    """Build features from the latest stats, scoring relative to past seasons, and experience."""
    pts_history = F.col(CAREER_LAYOUT.history)["pts"]
    last_pts = CAREER_LAYOUT.latest("pts")
    previous_pts = F.coalesce(F.try_element_at(pts_history, F.lit(-2)), last_pts)
    experience = CAREER_LAYOUT.latest("season") - CAREER_LAYOUT.first("season")
    return [
        last_pts,
        previous_pts - last_pts,
        array_mean(pts_history) - last_pts,
        experience,
        last_pts * experience,
        last_pts * F.log1p(experience),
        *(
            F.coalesce(CAREER_LAYOUT.latest(name), F.lit(0))
            for name in ("gp", "reb", "ast")
        ),
    ]
