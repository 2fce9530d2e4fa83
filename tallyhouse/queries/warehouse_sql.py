"""DuckDB reference SQL for the ``warehouse`` queries."""

from tallyhouse.queries import activity_sql, facts_sql, graph_sql, players_sql
from tallyhouse.queries.activity_sql import HITS_CTE
from tallyhouse.queries.dimensions_sql import (
    PREVIOUS_STATE_INTERVALS,
    STATE_INTERVALS,
    STATES,
)
from tallyhouse.queries.facts_sql import DEDUPLICATED_FACT_LINES
from tallyhouse.queries.graph_sql import APPEARANCES, PAIR_EDGES, VERTEX_KEYS

TABLE_SIZES = f"""
WITH {HITS_CTE}, user_months AS (
    SELECT DISTINCT user_id, date_trunc('month', day) FROM hits WHERE day <= '2023-01-31'
)
SELECT 'players' AS table_name, count(*) AS row_count FROM ({STATES})
UNION ALL SELECT 'players_scd', count(*) FROM ({STATE_INTERVALS})
UNION ALL SELECT 'fact_game_details', count(*) FROM ({DEDUPLICATED_FACT_LINES})
UNION ALL SELECT 'vertices', count(*) FROM ({VERTEX_KEYS})
UNION ALL SELECT 'edges', count(*) + (SELECT count(*) FROM ({APPEARANCES})) FROM ({PAIR_EDGES})
UNION ALL SELECT 'users_cumulated', count(DISTINCT user_id) FROM user_months
UNION ALL SELECT 'array_metrics', count(*) FROM user_months"""


def _build_control_totals_sql(season: int, intervals_sql: str, cutoff_date: str) -> str:
    return f"""
WITH {players_sql.KNOWN_SEASONS}, {HITS_CTE}, counted AS (FROM hits WHERE day <= '{cutoff_date}')
SELECT table_name, row_count, coalesce(total, 0)::DOUBLE AS total FROM (
    SELECT 'players', count(DISTINCT (player_name, current_season)), count(*)
        FROM known_seasons WHERE current_season <= {season}
    UNION ALL SELECT 'players_scd', count(*), sum(end_season - start_season + 1) FILTER (is_active)
        FROM ({intervals_sql})
    UNION ALL SELECT 'fact_game_details', count(*), sum(pts) FROM ({DEDUPLICATED_FACT_LINES})
    UNION ALL SELECT 'vertices', (SELECT count(*) FROM ({VERTEX_KEYS})), sum(pts)
        FROM game_details WHERE player_id IS NOT NULL
    UNION ALL SELECT 'edges', count(*) + (SELECT count(*) FROM ({APPEARANCES})), sum(num_games)
        FROM ({PAIR_EDGES})
    UNION ALL SELECT 'users_cumulated', count(DISTINCT user_id), count(DISTINCT (user_id, day))
        FROM counted
    UNION ALL SELECT 'array_metrics', count(DISTINCT (user_id, last_day(day))), count(*)
        FROM counted
) totals(table_name, row_count, total)"""


TOTALS_BEFORE_AND_AFTER = f"""
WITH old_games AS (FROM games WHERE (season > 2021) IS NOT TRUE),
    old_lines AS (FROM game_details ANTI JOIN (FROM games WHERE season > 2021) USING (game_id)),
    old_requests AS (FROM web_events WHERE received_at::DATE <= '2023-01-30')
SELECT 'before' AS stage, * FROM (
    WITH games AS (FROM old_games), game_details AS (FROM old_lines),
        web_events AS (FROM old_requests)
    FROM ({_build_control_totals_sql(2021, PREVIOUS_STATE_INTERVALS, "2023-01-30")})
)
UNION ALL SELECT 'after', * FROM ({_build_control_totals_sql(2022, STATE_INTERVALS, "2023-01-31")})"""

_PARTITION_TOTALS = f"""
WITH {players_sql.KNOWN_SEASONS}, {HITS_CTE}, counted AS (FROM hits WHERE day <= '2023-01-31')
SELECT table_name, part, row_count, coalesce(total, 0)::DOUBLE AS total,
    coalesce(edge_points, 0)::BIGINT AS edge_points
FROM (
    SELECT 'players', current_season::VARCHAR, count(DISTINCT player_name), count(*), 0
        FROM known_seasons GROUP BY 2
    UNION ALL SELECT 'players_scd', scoring_class, count(*),
        sum(end_season - start_season + 1) FILTER (is_active), 0 FROM ({STATE_INTERVALS}) GROUP BY 2
    UNION ALL SELECT 'fact_game_details', season::VARCHAR, count(*), sum(pts), 0
        FROM ({DEDUPLICATED_FACT_LINES}) GROUP BY 2
    UNION ALL SELECT 'vertices', type, count(*), sum(total_points), 0
        FROM ({VERTEX_KEYS}) LEFT JOIN ({graph_sql.PLAYER_VERTICES}) USING (identifier, type)
        GROUP BY 2
    UNION ALL SELECT 'edges', 'plays_in', count(*), 0, sum(pts) FROM ({APPEARANCES})
    UNION ALL SELECT 'edges', edge_type, count(*), sum(num_games),
        sum(coalesce(subject_points, 0) + coalesce(object_points, 0)) FROM ({PAIR_EDGES}) GROUP BY 2
    UNION ALL SELECT 'users_cumulated', '2023-01-31', count(DISTINCT user_id),
        count(DISTINCT (user_id, day)), 0 FROM counted
    UNION ALL SELECT 'array_metrics', strftime(day, '%Y-%m-01'), count(DISTINCT user_id),
        count(*), 0 FROM counted GROUP BY 2
) totals(table_name, part, row_count, total, edge_points) WHERE row_count > 0"""


def _build_late_delivery_sql(stage: int) -> str:
    return f"""(
WITH seasons_so_far AS (
    FROM player_seasons WHERE CASE season WHEN 2020 THEN 1 WHEN 2022 THEN 2 ELSE 0 END <= {stage}
), games_so_far AS (
    FROM games WHERE if(month(game_date_est) = 3, 1, 0) <= {stage}
), lines_so_far AS (
    SELECT game_details.* FROM game_details LEFT JOIN games USING (game_id)
    WHERE if(season = 2021 AND pts % 2 <> 0, 2, 0) <= {stage}
), requests_so_far AS (
    SELECT * EXCLUDE (event_ts) FROM ({activity_sql.TIMESTAMPED_REQUESTS})
    WHERE least(coalesce(received_at::DATE - event_ts::DATE, 0), 2) <= {stage}
)
SELECT {stage} AS stage, * FROM (
    WITH player_seasons AS (FROM seasons_so_far), games AS (FROM games_so_far),
        game_details AS (FROM lines_so_far), web_events AS (FROM requests_so_far)
    FROM ({_PARTITION_TOTALS})
))"""


PARTITIONS_AFTER_EACH_DELIVERY = " UNION ALL ".join(
    map(_build_late_delivery_sql, range(3))
)

RECONCILED_TABLES = f"""
WITH {HITS_CTE}, plays AS ({APPEARANCES}), facts AS ({DEDUPLICATED_FACT_LINES}), played AS (
    SELECT DISTINCT player_name, season FROM player_seasons WHERE season BETWEEN 1996 AND 2022
), amounts(check_name, subject, expected, found) AS (
    SELECT 'player_games', player_id::VARCHAR, 1, 0 FROM game_details WHERE player_id IS NOT NULL
    UNION ALL SELECT 'player_games', player_id::VARCHAR, 0, 1 FROM plays
    UNION ALL SELECT 'player_points', player_id::VARCHAR, coalesce(pts, 0), 0 FROM plays
    UNION ALL SELECT 'player_points', player_id::VARCHAR, 0, coalesce(pts, 0) FROM facts
    UNION ALL SELECT 'game_vertex', game_id::VARCHAR, 1,
        if(game_id IN (SELECT game_id FROM games), 1, 0) FROM plays
    UNION ALL SELECT 'team_vertex', team_id::VARCHAR, 1,
        if(team_id IN (SELECT team_id FROM teams), 1, 0) FROM facts
    UNION ALL SELECT 'fact_history', player_name, 1, if(played.season IS NULL, 0, 1)
        FROM facts LEFT JOIN played USING (player_name, season)
    UNION ALL SELECT 'active_seasons', player_name, 1, 1 FROM played
    UNION ALL SELECT 'active_days', user_id::VARCHAR, 1, 1
        FROM (SELECT DISTINCT user_id, day FROM hits WHERE day <= '2023-01-31')
)
SELECT *, expected = found AS is_match FROM (
    SELECT check_name, subject, sum(expected)::BIGINT AS expected, sum(found)::BIGINT AS found
    FROM amounts GROUP BY ALL
) WHERE expected <> 0 OR found <> 0"""

REPORT_TOTALS = f"""
SELECT report, subject, count(*) AS num_rows, sum(measure) AS total FROM (
    SELECT 'player_growth_ranking', player_name, growth FROM ({players_sql.SCORING_GROWTH})
    UNION ALL SELECT 'facts_with_teams', nickname, m_pts FROM ({facts_sql.FACTS_WITH_TEAMS})
    UNION ALL SELECT 'absence_rate', dim_player_name, bailed_pct FROM ({facts_sql.ABSENCE_RATES})
    UNION ALL SELECT 'absence_rate_home_away', dim_player_name, total_points
        FROM ({facts_sql.ABSENCE_RATES_BY_VENUE})
    UNION ALL SELECT 'best_game_points', player_name, max_pts FROM ({graph_sql.MAX_POINTS})
    UNION ALL SELECT 'player_neighbor_report', subject_identifier, games_per_point
        FROM ({graph_sql.NEIGHBOURS})
    UNION ALL SELECT 'user_activity_bitmask', user_id, length(replace(activity_bits, '0', ''))
        FROM ({activity_sql.BITMASKS})
) published(report, subject, measure) GROUP BY ALL"""

ENTITY_LOOKUPS = f"""
WITH played AS ({players_sql.EARLY_SEASONS}), days AS ({activity_sql.MONTH_CALENDAR})
SELECT 'player' AS entity_type, player_name AS entity_id, season::VARCHAR AS period,
    true AS is_active, gp, pts, reb, ast
FROM played
WHERE player_name
    = (SELECT first(player_name ORDER BY pts DESC NULLS LAST, player_name) FROM played)
UNION ALL SELECT 'user', user_id, calendar_date::VARCHAR, is_active, NULL, NULL, NULL, NULL
FROM days WHERE user_id::BIGINT = (SELECT max(user_id::BIGINT) FROM days WHERE is_active)"""

LEADERS_SEASONS = """
WITH played AS (
    SELECT DISTINCT player_name, season, gp, pts, reb, ast
    FROM player_seasons WHERE season BETWEEN 1996 AND 2022
)
FROM played WHERE player_name IN (
    SELECT first(player_name ORDER BY pts DESC NULLS LAST, player_name) FROM played GROUP BY season
)"""
