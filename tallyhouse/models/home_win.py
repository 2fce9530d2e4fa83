"""Predict the probability that the home team wins a game."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.models.regression import fit_logistic_regression
from tallyhouse.sources.scratch import materialize

# Rolling windows for team form: about one season and about three seasons.
FORM_WINDOW_DAYS = (180, 1100)

# Smooth each average with a prior of this many tied games, so a few results cannot dominate it.
_PRIOR_GAMES = 5

# Basketball heuristics: the home-court advantage in points, and the point margin that raises the
# log odds of a win by one.
_HOME_ADVANTAGE_POINTS = 3
_POINTS_PER_LOG_ODDS = 8


def predict_home_win_probabilities(games: DataFrame, season: int) -> DataFrame:
    """Return ``home_win_probability`` and ``home_won`` for a season's games with a date and teams.

    The model is trained on games from earlier seasons, up to :func:`find_training_cutoff`. Its
    features are the differences between the two teams' form on the day before a game. To avoid
    leaking results from a game's own date or later, games dated within the training period are
    scored with fixed weights instead of fitted ones.
    """
    home_won = F.when(F.col("home_team_wins").isin(0, 1), F.col("home_team_wins") == 1)
    valid_games = games.filter(
        all_not_null(["game_date_est", "home_team_id", "visitor_team_id"])
    )
    valid_games = valid_games.withColumn("home_won", home_won)
    team_form = compute_team_form(valid_games)
    is_target_season = F.col("season") == season
    for side in ("home", "visitor"):
        side_form = team_form.withColumnsRenamed(
            {"team_id": f"{side}_team_id", "form": f"{side}_form"}
        )
        valid_games = valid_games.join(side_form, [f"{side}_team_id", "game_date_est"])
    valid_games = materialize(valid_games)
    in_training_period = F.col("game_date_est") <= F.lit(
        find_training_cutoff(valid_games, season)
    )
    examples = valid_games.filter(in_training_period & (F.col("season") < season))
    form_diffs = {
        name: F.col("home_form")[name] - F.col("visitor_form")[name]
        for name in team_form.schema["form"].dataType.names
    }
    model_probability = fit_logistic_regression(
        examples, list(form_diffs.values()), F.col("home_won")
    )
    expected_margin = _HOME_ADVANTAGE_POINTS + sum(
        form_diffs[f"margin_{days}"] for days in FORM_WINDOW_DAYS
    ) / len(FORM_WINDOW_DAYS)
    heuristic_probability = 1 / (1 + F.exp(-expected_margin / _POINTS_PER_LOG_ODDS))
    probability = F.when(in_training_period, heuristic_probability).otherwise(
        model_probability
    )
    return valid_games.filter(is_target_season).select(
        "game_id", probability.alias("home_win_probability"), "home_won"
    )


def find_training_cutoff(games: DataFrame, season: int) -> date | None:
    """Return the date that best separates games of earlier seasons from those of ``season``.

    The cutoff minimizes the number of games on the wrong side, so a mistyped date costs only one
    training example or one fitted prediction, however far off it is. Game results are not used.
    Returns None if the cutoff precedes all games.
    """
    season_sign = F.when(F.col("season") < season, 1).when(
        F.col("season") == season, -1
    )
    # There is at most one row per calendar day, so the unpartitioned window stays small.
    daily_totals = games.groupBy("game_date_est").agg(
        F.sum(season_sign).alias("surplus")
    )
    running_total = F.sum("surplus").over(Window.orderBy("game_date_est"))
    candidates = daily_totals.withColumn("surplus", running_total).filter(
        F.col("surplus") > 0
    )
    best = candidates.orderBy(F.desc("surplus"), "game_date_est").first()
    return best["game_date_est"] if best else None


def compute_team_form(games: DataFrame) -> DataFrame:
    """Compute ``form`` per team and game date: rolling mean result and margin over prior dates."""

    def build_team_result(team_column: str, sign: int) -> Column:
        return F.struct(
            F.col(team_column).alias("team_id"),
            (sign * (2 * F.col("home_won").cast("int") - 1)).alias("result"),
            (sign * (F.col("pts_home").cast("bigint") - F.col("pts_away"))).alias(
                "margin"
            ),
        )

    team_results = F.inline(
        F.array(
            build_team_result("home_team_id", 1),
            build_team_result("visitor_team_id", -1),
        )
    )
    measures = ("result", "margin")
    daily_totals = (
        games.select("game_date_est", team_results)
        .groupBy("team_id", "game_date_est")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(F.count(name).alias(f"{name}_games") for name in measures),
        )
    )
    team_window = Window.partitionBy("team_id").orderBy(F.unix_date("game_date_est"))

    def rolling_mean(name: str, days: int) -> Column:
        lookback = team_window.rangeBetween(-days, -1)
        average = F.sum(name).over(lookback) / (
            F.sum(f"{name}_games").over(lookback) + _PRIOR_GAMES
        )
        return F.coalesce(average, F.lit(0.0)).alias(f"{name}_{days}")

    form = F.struct(
        *(rolling_mean(name, days) for name in measures for days in FORM_WINDOW_DAYS)
    )
    return daily_totals.select("team_id", "game_date_est", form.alias("form"))
