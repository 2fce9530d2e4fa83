"""Predict which users will be active in the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bits import dates_to_bitmask, count_active_days
from tallyhouse.models.regression import fit_logistic_regression

HORIZON_DAYS = 7


def predict_return_probabilities(
    snapshot: DataFrame, training_weeks: int = 3
) -> DataFrame:
    """Predict each user's ``return_probability`` for the week after a date list snapshot.

    Training examples come from the snapshot itself: the as-of date is shifted back by whole weeks,
    and activity in the following week is the label. No data after the snapshot can therefore leak
    into the result. ``training_weeks`` bounds the training set to at most one example per user for
    each of that many trailing weeks. The features cover each user's whole history.
    """
    weeks_back = F.explode(F.sequence(F.lit(1), F.lit(training_weeks)))
    examples = (
        snapshot.withColumn("weeks_back", weeks_back)
        .withColumn(
            "date_current",
            F.date_sub("date_current", F.col("weeks_back") * HORIZON_DAYS),
        )
        .filter(F.array_min("dates_active") <= F.col("date_current"))
    )
    week_end = F.date_add("date_current", HORIZON_DAYS)
    has_returned = dates_to_bitmask("dates_active", week_end, HORIZON_DAYS) > 0
    probability = fit_logistic_regression(
        _with_history(examples), _build_features(), has_returned
    )
    return _with_history(snapshot).select(
        "user_id", probability.alias("return_probability")
    )


def _with_history(datelists: DataFrame) -> DataFrame:
    past_dates = F.filter("dates_active", lambda day: day <= F.col("date_current"))
    return datelists.withColumns(
        {
            "past": past_dates,
            "mask": dates_to_bitmask("dates_active", "date_current", 31),
        }
    )


def _build_features() -> list[Column]:
    """Build features for frequency in trailing windows, recency and overall activity rate."""
    tenure_days = F.datediff("date_current", F.array_min("past")) + 1
    days_since_active = F.datediff("date_current", F.array_max("past"))
    activity_rate = F.size("past") / (tenure_days + HORIZON_DAYS)
    return [
        *(F.log1p(count_active_days("mask", days)) for days in (7, 14, 31)),
        count_active_days("mask", 31),
        F.log1p(days_since_active),
        F.log(activity_rate),
        F.log1p(activity_rate * days_since_active),
    ]
