"""DuckDB reference SQL for the ``facts`` queries."""

from tallyhouse.queries.dimensions_sql import STATES
from tallyhouse.queries.players_sql import SCORING_CLASS
from tallyhouse.sources.inputs import BOX_SCORE_MEASURES, GAME_DETAILS

LINE_DEDUP_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("pts", *GAME_DETAILS.columns)
)

DEDUPLICATED_FACT_LINES = f"""
SELECT * FROM game_details JOIN games USING (game_id)
WHERE game_date_est IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY game_date_est, team_id, player_id ORDER BY {LINE_DEDUP_ORDER}) = 1"""

GAME_FACTS = f"""
SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id,
    player_id AS dim_player_id, player_name AS dim_player_name,
    start_position AS dim_start_position, team_id = home_team_id AS dim_is_playing_at_home,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
    (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
    CASE WHEN regexp_full_match(minutes_text, '[0-9]+:[0-9]+')
        THEN split(minutes_text, ':')[1]::DOUBLE + split(minutes_text, ':')[2]::DOUBLE / 60
    END::FLOAT AS m_minutes,
    {", ".join(f"{name} AS m_{name}" for name in BOX_SCORE_MEASURES)}
FROM ({DEDUPLICATED_FACT_LINES})"""

LINE_OUTCOMES = f"""
SELECT season, outcome, count(*) AS num_lines, sum(pts)::BIGINT AS total_points FROM (
    SELECT season, pts, CASE WHEN header_id IS NULL THEN 'no_header'
        WHEN game_date_est IS NULL OR team_id IS NULL OR player_id IS NULL THEN 'null_key'
        WHEN row_number() OVER rivals = 1 THEN 'fact'
        WHEN game_id = first_value(game_id) OVER rivals THEN 'superseded'
        ELSE 'other_game' END AS outcome
    FROM game_details LEFT JOIN (SELECT * RENAME (game_id AS header_id) FROM games)
        ON game_id = header_id
    WINDOW rivals AS (PARTITION BY game_date_est, team_id, player_id ORDER BY {LINE_DEDUP_ORDER})
) GROUP BY ALL"""

SEASON_SUMMARY = f"""
SELECT season AS dim_season, count(*) AS num_facts, count(DISTINCT player_id) AS num_players,
    sum(pts)::BIGINT AS total_points, min(game_date_est) AS first_date,
    max(game_date_est) AS last_date
FROM ({DEDUPLICATED_FACT_LINES}) GROUP BY season"""

FACTS_WITH_TEAMS = f"SELECT * FROM teams JOIN ({GAME_FACTS}) ON team_id = dim_team_id"

_ABSENCE_AGGREGATES = """count(*) FILTER (dim_not_with_team) AS bailed_num,
    avg(dim_not_with_team::INTEGER) AS bailed_pct"""

ABSENCE_RATES = f"""
SELECT dim_player_name, count(*) AS num_games, {_ABSENCE_AGGREGATES}
FROM ({GAME_FACTS}) GROUP BY ALL ORDER BY bailed_pct DESC"""

ABSENCE_RATES_BY_VENUE = f"""
SELECT dim_player_name, dim_is_playing_at_home, count(*) AS num_games,
    sum(m_pts)::BIGINT AS total_points, {_ABSENCE_AGGREGATES}
FROM ({GAME_FACTS}) GROUP BY ALL ORDER BY bailed_pct DESC"""

_ROLLUP_AGGREGATES = """count(*) AS num_facts, sum(pts)::BIGINT AS total_points,
    sum(reb)::BIGINT AS total_rebounds,
    count(*) FILTER (regexp_matches(comment_text, 'DNP|DND|NWT')) AS num_absent"""

ROLLUPS = f"""
WITH lines AS ({DEDUPLICATED_FACT_LINES})
SELECT 'player_team' AS grain, player_id AS dim_player_id, team_id AS dim_team_id,
    NULL::INTEGER AS dim_season, {_ROLLUP_AGGREGATES} FROM lines GROUP BY player_id, team_id
UNION ALL
SELECT 'player_season', player_id, NULL, season, {_ROLLUP_AGGREGATES} FROM lines GROUP BY player_id, season
UNION ALL SELECT 'team', NULL, team_id, NULL, {_ROLLUP_AGGREGATES} FROM lines GROUP BY team_id
UNION ALL SELECT 'all', NULL, NULL, NULL, {_ROLLUP_AGGREGATES} FROM lines HAVING count(*) > 0"""

FACT_TOTALS_BY_STATE = f"""
SELECT season AS dim_season, scoring_class, is_active, count(*) AS num_facts,
    sum(pts)::BIGINT AS total_points
FROM ({DEDUPLICATED_FACT_LINES}) lines LEFT JOIN ({STATES}) states
    ON states.player_name = lines.player_name AND current_season = season
GROUP BY ALL"""

TEAM_STINTS = """
WITH entries AS (
    SELECT DISTINCT player_id, game_date_est, team_id FROM game_details JOIN games USING (game_id)
    WHERE player_id IS NOT NULL AND game_date_est IS NOT NULL AND team_id IS NOT NULL
), moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id)
        OVER (PARTITION BY player_id ORDER BY game_date_est, team_id) AS moved
    FROM entries
), numbered AS (
    SELECT *, count(*) FILTER (moved)
        OVER (PARTITION BY player_id ORDER BY game_date_est, team_id) AS stint
    FROM moves
)
SELECT player_id, stint::INTEGER AS stint_number, team_id, min(game_date_est) AS start_date,
    max(game_date_est) AS end_date, count(*) AS num_games,
    stint = max(stint) OVER (PARTITION BY player_id) AS is_current
FROM numbered GROUP BY player_id, stint, team_id"""

HISTORIES_BY_ID = f"""
WITH seasons AS (
    SELECT player_id, season, count(*)::INTEGER AS gp, avg(pts) AS pts, avg(reb) AS reb,
        avg(ast) AS ast
    FROM ({DEDUPLICATED_FACT_LINES}) WHERE pts IS NOT NULL AND season IS NOT NULL GROUP BY player_id, season
), careers AS (
    SELECT player_id, list(struct_pack(season, gp, pts, reb, ast) ORDER BY season) AS season_stats,
        last(pts ORDER BY season) AS last_pts, max(season) AS last_season,
        max(max(season)) OVER () AS current_season
    FROM seasons GROUP BY player_id
)
SELECT player_id, season_stats, {SCORING_CLASS} AS scoring_class,
    current_season - last_season AS year_since_last_season, current_season
FROM careers"""
