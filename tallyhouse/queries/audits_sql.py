"""DuckDB reference SQL for the ``audits`` queries."""

from tallyhouse.queries import graph_sql
from tallyhouse.queries.activity_sql import TIMESTAMPED_REQUESTS
from tallyhouse.queries.facts_sql import LINE_DEDUP_ORDER, DEDUPLICATED_FACT_LINES
from tallyhouse.queries.graph_sql import EDGE_TYPES, VERTEX_KEYS, VERTEX_TYPES

PERIOD_BOUNDS = f"""
SELECT (SELECT min(season) FROM player_seasons) AS first_season,
    (SELECT max(season) FROM player_seasons) AS last_season,
    min(event_ts) AS first_event_time, max(event_ts) AS last_event_time,
    count(*) - count(event_ts) AS invalid_times
FROM ({TIMESTAMPED_REQUESTS})"""

DUPLICATE_LINE_KEYS = """
SELECT game_id, team_id, player_id, count(*) AS copies
FROM game_details WHERE game_id IS NOT NULL GROUP BY ALL HAVING copies > 1"""

NUMBERED_LINES = f"""
SELECT *, (row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {LINE_DEDUP_ORDER}))
    ::INTEGER AS row_num
FROM game_details ORDER BY row_num DESC"""

DEDUPLICATED_LINES = (
    f"SELECT * EXCLUDE (row_num) FROM ({NUMBERED_LINES}) WHERE row_num = 1"
)

LINES_WITH_GAME_DATES = f"""
SELECT lines.*, game_date_est, season, home_team_id
FROM ({DEDUPLICATED_LINES}) lines JOIN games USING (game_id)"""

REJECTED_LINES = f"""
SELECT line.*, CASE
    WHEN header.game_id IS NULL THEN 'no_header'
    WHEN winner.game_id IS NULL THEN 'null_key'
    ELSE 'other_game' END AS reason, header.season
FROM game_details line
LEFT JOIN games header ON header.game_id = line.game_id
LEFT JOIN ({DEDUPLICATED_FACT_LINES}) winner ON winner.game_date_est = header.game_date_est
    AND winner.team_id = line.team_id AND winner.player_id = line.player_id
WHERE (winner.game_id = line.game_id) IS NOT TRUE"""

RECONCILED_SCORES = """
WITH scores AS (
    SELECT game_id, team_id, coalesce(max(pts), 0) AS pts FROM game_details
    WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY game_id, team_id, player_id
)
SELECT coalesce(games.game_id, scores.game_id) AS game_id, pts_home, pts_away,
    (sum(pts) FILTER (team_id = home_team_id))::BIGINT AS box_home,
    (sum(pts) FILTER (team_id = visitor_team_id))::BIGINT AS box_away,
    CASE WHEN count(games.game_id) = 0 THEN 'no_header' WHEN count(pts) = 0 THEN 'no_details'
        WHEN box_home = pts_home AND box_away = pts_away THEN 'match' ELSE 'mismatch' END AS status
FROM games FULL JOIN scores ON games.game_id = scores.game_id GROUP BY 1, 2, 3"""

REJECTED_FACT_KEYS = """
SELECT game_date_est AS dim_game_date, team_id AS dim_team_id, player_id AS dim_player_id,
    count(DISTINCT game_id) AS num_rows,
    game_date_est IS NULL OR team_id IS NULL OR player_id IS NULL AS has_null,
    num_rows > 1 AS is_repeated
FROM game_details JOIN games USING (game_id)
GROUP BY game_date_est, team_id, player_id HAVING has_null OR is_repeated"""

REJECTED_METRIC_KEYS = """
FROM (
    SELECT batch.*, user_id IS NULL OR month_start IS NULL OR metric_name IS NULL AS has_null,
        num_rows > 1 AS is_repeated, stored_metrics.user_id IS NOT NULL AS is_stored
    FROM (
        SELECT user_id, month_start, metric_name, count(*) AS num_rows
        FROM metric_updates GROUP BY ALL
    ) batch LEFT JOIN stored_metrics USING (user_id, month_start, metric_name)
) WHERE has_null OR is_repeated OR is_stored"""

_EDGE_KEY = (
    "subject_identifier, subject_type, object_identifier, object_type, edge_type"
)

REJECTED_EDGE_KEYS = f"""
WITH batch AS (SELECT {_EDGE_KEY}, count(*) AS num_rows FROM staged_edges GROUP BY ALL), edges AS (
    SELECT {_EDGE_KEY} FROM ({graph_sql.PLAYS_IN_EDGES})
    UNION ALL SELECT {_EDGE_KEY} FROM ({graph_sql.PLAYS_ON_EDGES})
    UNION ALL SELECT {_EDGE_KEY} FROM ({graph_sql.PAIR_EDGES})
)
SELECT batch.*, list_count([{_EDGE_KEY}]) < 5 AS has_null, num_rows > 1 AS is_repeated,
    edges.edge_type IS NOT NULL AS is_stored
FROM batch LEFT JOIN edges USING ({_EDGE_KEY}) WHERE has_null OR is_repeated OR is_stored"""

INVALID_TYPE_EDGES = f"""
SELECT *, (subject_type IN {VERTEX_TYPES}) IS FALSE AS bad_subject_type,
    (object_type IN {VERTEX_TYPES}) IS FALSE AS bad_object_type,
    (edge_type IN {EDGE_TYPES}) IS FALSE AS bad_edge_type
FROM staged_edges WHERE bad_subject_type OR bad_object_type OR bad_edge_type"""

DANGLING_EDGES = f"""
WITH vertices AS ({VERTEX_KEYS})
FROM (
    SELECT DISTINCT * EXCLUDE (properties),
        NOT EXISTS (FROM vertices WHERE identifier = subject_identifier AND type = subject_type)
            AS subject_missing,
        NOT EXISTS (FROM vertices WHERE identifier = object_identifier AND type = object_type)
            AS object_missing
    FROM staged_edges
) WHERE subject_missing OR object_missing"""
