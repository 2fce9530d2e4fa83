"""Entity resolution between season rows and box-score player IDs.

Season rows identify a player only by name. Spellings can vary, and several IDs may share a name.
Candidate IDs are matched by name, then ranked by comparing the averages in both sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.skew import skew_join

_MEASURES = ("pts", "reb", "ast")

# Smooth the career distance with a prior of one season at the typical distance between unrelated
# players, so that many close seasons outweigh a single chance match.
_NON_MATCH_DISTANCE = 0.3

# The share of a row's distance that comes from its own season rather than from the whole career.
_OWN_SEASON_SHARE = 0.2


def link_seasons(
    seasons: DataFrame, facts: DataFrame, max_gap_seasons: int = 5
) -> DataFrame:
    """Return one row per ``player_name`` and ``season``, with the likeliest ``player_id`` or null.

    ``num_candidates`` counts the IDs with that name (ignoring case, spacing and accents) listed
    around the time of the career. ``distance`` measures how far the chosen ID's box-score averages
    are from the season rows. It is near 0 for a good match, and null if the two sources have no
    season in common. A name that reappears after a gap of more than ``max_gap_seasons`` is
    treated as a different player.
    """
    career_window = Window.partitionBy("name", "career_start", "player_id")
    overlaps_career = (
        F.col("first_listed") <= F.col("career_end") + max_gap_seasons
    ) & (F.col("last_listed") >= F.col("career_start") - max_gap_seasons)
    total_distance = F.sum("in_season").over(career_window)
    num_shared_seasons = F.count("in_season").over(career_window)
    deviation = F.coalesce(F.col("in_season") - F.col("in_career"), F.lit(0.0))
    career_seasons = _build_careers(seasons, max_gap_seasons)
    candidates = (
        skew_join(_build_player_profiles(facts), career_seasons, ["name"])
        .filter(overlaps_career)
        .withColumn(
            "in_season",
            _mean_relative_difference(F.try_element_at("averages", "season")),
        )
        .withColumn(
            "in_career",
            (total_distance + _NON_MATCH_DISTANCE) / (num_shared_seasons + 1),
        )
        .withColumn("distance", F.col("in_career") + _OWN_SEASON_SHARE * deviation)
    )
    sort_key = F.struct(
        F.isnull("distance"), "distance", -F.col("num_facts"), "player_id"
    )
    best_matches = candidates.groupBy("player_name", "season").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("num_candidates")
    )
    linked_seasons = career_seasons.join(
        best_matches, ["player_name", "season"], "left"
    ).fillna(0, "num_candidates")
    return linked_seasons.select(
        "player_name", "season", "best.player_id", "num_candidates", "best.distance"
    )


def _build_careers(seasons: DataFrame, max_gap_seasons: int) -> DataFrame:
    """Deduplicate season rows and add the normalized ``name`` and the career's start and end."""
    distinct_seasons = seasons.select("player_name", "season", *_MEASURES).distinct()
    name_window = Window.partitionBy("name").orderBy("season")
    is_same_career = (
        F.col("season") - F.lag("season").over(name_window) <= max_gap_seasons + 1
    )
    return (
        distinct_seasons.withColumn("name", normalize_name("player_name"))
        .withColumn("debut", F.when(is_same_career, None).otherwise(F.col("season")))
        .withColumn("career_start", F.max("debut").over(name_window))
        .withColumn(
            "career_end",
            F.max("season").over(Window.partitionBy("name", "career_start")),
        )
    )


def _build_player_profiles(facts: DataFrame) -> DataFrame:
    """Return one row per ID and normalized ``name``, with a map of its ``averages`` by season."""
    season_facts = facts.filter(F.isnotnull("dim_season")).withColumnRenamed(
        "dim_player_id", "player_id"
    )
    season_stats = season_facts.groupBy("player_id", "dim_season").agg(
        F.struct(*(F.avg(f"m_{name}").alias(name) for name in _MEASURES)).alias(
            "average"
        ),
        F.count("*").alias("num_facts"),
    )
    player_stats = season_stats.groupBy("player_id").agg(
        F.map_from_entries(F.collect_list(F.struct("dim_season", "average"))).alias(
            "averages"
        ),
        F.min("dim_season").alias("first_listed"),
        F.max("dim_season").alias("last_listed"),
        F.sum("num_facts").alias("num_facts"),
    )
    # Drop exact duplicates first, because comparing names by collation is slow.
    spellings = season_facts.select("player_id", "dim_player_name").distinct()
    names = spellings.select(
        "player_id", normalize_name("dim_player_name").alias("name")
    )
    return skew_join(names.distinct(), player_stats, ["player_id"])


def _mean_relative_difference(average: Column) -> Column:
    """Return the mean relative difference over the measures that are non-null in both sources."""
    diffs = [
        F.abs(F.col(name) - average[name]) / (1 + F.abs(name) + F.abs(average[name]))
        for name in _MEASURES
    ]
    total = sum(F.coalesce(diff, F.lit(0.0)) for diff in diffs)
    return F.try_divide(total, sum(diff.isNotNull().cast("int") for diff in diffs))
