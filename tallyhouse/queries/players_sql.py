"""DuckDB reference SQL for the ``players`` queries."""

_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

SCORING_CLASS = """CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
    WHEN last_pts > 10 THEN 'average' ELSE 'bad' END"""

# Repeat each season row once for every snapshot that contains it.
KNOWN_SEASONS = """known_seasons AS (
    SELECT *, unnest(range(season, 2023))::INTEGER AS current_season
    FROM (SELECT DISTINCT * FROM player_seasons WHERE season BETWEEN 1996 AND 2022)
)"""


def _build_snapshots_sql(agg_template: str, condition: str) -> str:
    attribute_exprs = ", ".join(
        f"{agg_template.format(name)} AS {name}" for name in _ATTRIBUTES
    )
    return f"""
WITH {KNOWN_SEASONS}, careers AS (
    SELECT player_name, current_season, {attribute_exprs},
        list(struct_pack(season, gp, pts, reb, ast) ORDER BY season) AS season_stats,
        last(pts ORDER BY season) AS last_pts, max(season) AS last_season
    FROM known_seasons WHERE {condition} GROUP BY player_name, current_season
)
SELECT player_name, {", ".join(_ATTRIBUTES)}, season_stats, {SCORING_CLASS} AS scoring_class,
    current_season - last_season AS year_since_last_season, current_season,
    current_season = last_season AS is_active
FROM careers"""


_LAST_NON_NULL_TEMPLATE = "last({0} ORDER BY season) FILTER ({0} IS NOT NULL)"
_MAX_VALUE_TEMPLATE = "max(max({0})) OVER (PARTITION BY player_name)"

INCREMENTAL_SNAPSHOT = _build_snapshots_sql(
    _LAST_NON_NULL_TEMPLATE, "current_season = 2001"
)
EARLY_SNAPSHOTS = _build_snapshots_sql(
    _LAST_NON_NULL_TEMPLATE, "current_season <= 2001"
)
RECENT_SNAPSHOTS = _build_snapshots_sql(
    _LAST_NON_NULL_TEMPLATE, "current_season >= 2019"
)
BACKFILLED_SNAPSHOTS = _build_snapshots_sql(_MAX_VALUE_TEMPLATE, "true")
BACKFILLED_SNAPSHOT = f"{BACKFILLED_SNAPSHOTS} WHERE current_season = 2001"

SEASON_SPINE = """
SELECT player_name, unnest(range(greatest(min(season), 1996), 2023))::INTEGER AS season
FROM player_seasons GROUP BY player_name"""

MAX_ATTRIBUTES = f"""
SELECT player_name, {", ".join(f"max({name}) AS {name}" for name in _ATTRIBUTES)}
FROM player_seasons GROUP BY player_name"""

EARLY_SEASONS = """
SELECT DISTINCT player_name, season, gp, pts, reb, ast
FROM player_seasons WHERE season BETWEEN 1996 AND 2001"""

NUMBERED_SEASONS = f"""
SELECT player_name,
    (row_number() OVER (PARTITION BY player_name ORDER BY season))::INTEGER AS position,
    struct_pack(season, gp, pts, reb, ast) AS season_stats
FROM ({EARLY_SEASONS})"""

FIRST_AND_LATEST_POINTS = f"""
SELECT player_name, first(pts ORDER BY season) AS first_pts, last(pts ORDER BY season) AS latest_pts
FROM ({EARLY_SEASONS}) GROUP BY player_name"""

SCORING_GROWTH = f"""
SELECT player_name, latest_pts::DOUBLE / if(first_pts = 0, 1, first_pts::DOUBLE) AS growth
FROM ({FIRST_AND_LATEST_POINTS}) ORDER BY growth DESC NULLS FIRST"""
