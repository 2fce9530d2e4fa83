"""DuckDB reference SQL for the ``dimensions`` queries."""

from tallyhouse.queries.players_sql import KNOWN_SEASONS, SCORING_CLASS


def _build_states_sql(condition: str) -> str:
    return f"""
WITH {KNOWN_SEASONS}
SELECT player_name, current_season, {SCORING_CLASS} AS scoring_class, is_active
FROM (
    SELECT player_name, current_season, last(pts ORDER BY season) AS last_pts,
        max(season) = current_season AS is_active
    FROM known_seasons WHERE {condition} GROUP BY player_name, current_season
)"""


def _runs(source_sql: str, tracked_columns: str, as_of: int) -> str:
    return f"""
SELECT player_name, {tracked_columns}, min(period) AS start_season, max(period) AS end_season,
    {as_of} AS current_season
FROM (
    SELECT player_name, {tracked_columns}, current_season AS period, current_season - row_number()
        OVER (PARTITION BY player_name, {tracked_columns} ORDER BY current_season) AS island
    FROM ({source_sql})
)
GROUP BY player_name, {tracked_columns}, island"""


_STATE_COLUMNS = "scoring_class, is_active"

STATES = _build_states_sql("true")
STATE_INTERVALS = _runs(STATES, _STATE_COLUMNS, 2022)
PREVIOUS_STATE_INTERVALS = _runs(
    _build_states_sql("current_season <= 2021"), _STATE_COLUMNS, 2021
)

ATTRIBUTE_INTERVALS = _runs(
    """SELECT DISTINCT player_name, height, college, country, season AS current_season
    FROM player_seasons WHERE season BETWEEN 1996 AND 2022""",
    "height, college, country",
    2022,
)

LATE_SEASON_CHANGES = f"""
WITH stale AS ({_runs(_build_states_sql("season <> 2020"), _STATE_COLUMNS, 2022)}), fresh AS ({STATE_INTERVALS})
SELECT * EXCLUDE (current_season), 'remove' AS action FROM (FROM stale EXCEPT FROM fresh)
UNION ALL
SELECT * EXCLUDE (current_season), 'add' FROM (FROM fresh EXCEPT FROM stale)"""

_STATES_WITH_PREVIOUS = f"""
WITH states AS ({STATES})
SELECT now.*, past.scoring_class AS previous_scoring_class, past.is_active AS previous_is_active,
    coalesce(now.scoring_class <> past.scoring_class OR now.is_active <> past.is_active, false)
        ::INTEGER AS change_indicator
FROM states now LEFT JOIN states past
    ON past.player_name = now.player_name AND past.current_season = now.current_season - 1"""

STATE_STREAKS = f"""
SELECT *, (sum(change_indicator) OVER (PARTITION BY player_name ORDER BY current_season))::BIGINT
    AS streak_identifier
FROM ({_STATES_WITH_PREVIOUS})"""

STATE_TRANSITIONS = f"""
SELECT current_season AS season, previous_scoring_class AS from_class,
    previous_is_active AS from_active, scoring_class AS to_class, is_active AS to_active,
    count(*) AS num_players
FROM ({_STATES_WITH_PREVIOUS}) GROUP BY ALL"""

STATE_SPANS = f"""
SELECT player_name, {_STATE_COLUMNS}, min(current_season) AS start_season, max(current_season) AS end_season
FROM ({STATES}) GROUP BY ALL"""

SPAN_OVERLAPS = f"""
WITH spans AS ({STATE_SPANS})
SELECT player_name, a.start_season AS first_start, a.end_season AS first_end,
    b.start_season AS second_start, b.end_season AS second_end,
    least(a.end_season, b.end_season) - b.start_season + 1 AS shared_seasons
FROM spans a JOIN spans b USING (player_name)
WHERE a.start_season < b.start_season AND b.start_season <= a.end_season"""

LABELLED_INTERVALS = f"""
SELECT * EXCLUDE (current_season), CASE
    WHEN end_season < 2021 THEN 'historical'
    WHEN start_season <= 2021 AND end_season = 2022 THEN 'unchanged'
    WHEN min(start_season) OVER (PARTITION BY player_name) = 2022 THEN 'new'
    ELSE 'changed' END AS change_kind
FROM ({STATE_INTERVALS})"""
