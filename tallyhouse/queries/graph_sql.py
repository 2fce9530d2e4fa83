"""DuckDB reference SQL for the ``graph`` queries."""

from tallyhouse.queries.facts_sql import LINE_DEDUP_ORDER

VERTEX_TYPES = "('player', 'team', 'game')"
EDGE_TYPES = "('play_against', 'shares_team', 'plays_in', 'plays_on')"

_EDGE_KEY = (
    "subject_identifier, subject_type, object_identifier, object_type, edge_type"
)


def _build_properties_sql(columns: str) -> str:
    return f"to_json(struct_pack({columns}))::VARCHAR AS properties, {columns}"


GAME_VERTICES = f"""
SELECT game_id::VARCHAR AS identifier, 'game' AS type,
    {_build_properties_sql("pts_home, pts_away, winning_team")}
FROM (SELECT *, if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team FROM games)"""

PLAYER_VERTICES = f"""
SELECT player_id::VARCHAR AS identifier, 'player' AS type,
    {_build_properties_sql("player_name, number_of_games, total_points, teams")}
FROM (
    SELECT player_id, max(player_name) AS player_name, count(*) AS number_of_games,
        sum(pts)::BIGINT AS total_points,
        list(DISTINCT team_id ORDER BY team_id NULLS LAST) AS teams
    FROM game_details WHERE player_id IS NOT NULL GROUP BY player_id
)"""

TEAM_VERTICES = f"""
SELECT team_id::VARCHAR AS identifier, 'team' AS type,
    {_build_properties_sql("abbreviation, nickname, city, arena, year_found")}
FROM (
    SELECT DISTINCT ON (team_id) * RENAME (yearfounded AS year_found)
    FROM teams ORDER BY ALL DESC NULLS LAST
)"""

VERTEX_KEYS = """
SELECT game_id::VARCHAR AS identifier, 'game' AS type FROM games
UNION SELECT team_id::VARCHAR, 'team' FROM teams
UNION SELECT player_id::VARCHAR, 'player' FROM game_details WHERE player_id IS NOT NULL"""

APPEARANCES = f"""
SELECT * FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY {LINE_DEDUP_ORDER}) = 1"""

PLAYS_IN_EDGES = f"""
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
    game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
    {_build_properties_sql("start_position, pts, team_id, team_abbreviation")}
FROM ({APPEARANCES})"""

PLAYS_ON_EDGES = f"""
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
    team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
    {_build_properties_sql("num_games, first_date, last_date")}
FROM (
    SELECT player_id, team_id, count(*) AS num_games, min(game_date_est) AS first_date,
        max(game_date_est) AS last_date
    FROM ({APPEARANCES}) LEFT JOIN games USING (game_id) WHERE team_id IS NOT NULL GROUP BY ALL
)"""

# Self-join on game_id to produce every player pair in both directions.
PLAYER_PAIRS_BY_GAME = f"""
WITH appearances AS ({APPEARANCES})
SELECT game_id, one.player_id, other.player_id AS other_id, one.pts, other.pts AS other_pts,
    (one.team_abbreviation = other.team_abbreviation) IS TRUE AS are_teammates,
    one.player_name <> other.player_name AS names_differ
FROM appearances one JOIN appearances other USING (game_id)
WHERE one.player_id <> other.player_id"""

_PAIR_KEY_COLUMNS = """player_id::VARCHAR AS subject_identifier, other_id::VARCHAR AS object_identifier,
    if(are_teammates, 'shares_team', 'play_against') AS edge_type"""
_PAIR_AGGREGATES = """count(*) AS num_games, sum(pts)::BIGINT AS subject_points,
    sum(other_pts)::BIGINT AS object_points"""

PAIR_EDGES = f"""
SELECT subject_identifier, 'player' AS subject_type, object_identifier, 'player' AS object_type,
    edge_type, {_build_properties_sql("num_games, subject_points, object_points")}
FROM (SELECT {_PAIR_KEY_COLUMNS}, {_PAIR_AGGREGATES} FROM ({PLAYER_PAIRS_BY_GAME}) WHERE player_id > other_id GROUP BY ALL)"""

NAMED_PAIRS = f"""
SELECT {_PAIR_KEY_COLUMNS}, {_PAIR_AGGREGATES}
FROM ({PLAYER_PAIRS_BY_GAME}) WHERE player_id > other_id AND names_differ GROUP BY ALL"""

NEWEST_SEASON_PAIRS = f"""
WITH dated AS (
    SELECT *, (season = (SELECT max(season) FROM games)) IS TRUE AS is_new
    FROM ({PLAYER_PAIRS_BY_GAME}) LEFT JOIN games USING (game_id) WHERE player_id > other_id
)
SELECT {_PAIR_KEY_COLUMNS}, if(bool_and(is_new), 'inserted', 'updated') AS action, {_PAIR_AGGREGATES}
FROM dated GROUP BY 1, 2, 3 HAVING bool_or(is_new)"""

ELEMENT_COUNTS = f"""
SELECT element, type, count(*) AS row_count FROM (
    SELECT 'vertex' AS element, type FROM ({VERTEX_KEYS})
    UNION ALL SELECT 'edge', edge_type FROM ({PLAYS_IN_EDGES})
    UNION ALL SELECT 'edge', edge_type FROM ({PAIR_EDGES})
) GROUP BY ALL"""

STAGED_EDGE_VALIDATION_RESULTS = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN list_count([{_EDGE_KEY}]) < 5 THEN 'null_key'
        WHEN subject_type NOT IN {VERTEX_TYPES} OR object_type NOT IN {VERTEX_TYPES}
            OR edge_type NOT IN {EDGE_TYPES} THEN 'bad_label'
        WHEN NOT json_valid(properties) THEN 'bad_json' END AS fault
    FROM (SELECT *, count(*) AS copies FROM staged_edges GROUP BY ALL)
)
SELECT * EXCLUDE (fault), coalesce(
    fault, if(count(*) OVER (PARTITION BY {_EDGE_KEY}, fault) > 1, 'repeated_key', 'loaded')
) AS verdict
FROM checked"""

_NAMED_APPEARANCES = f"""({PLAYER_VERTICES}) vertex
    JOIN ({APPEARANCES}) appearance ON identifier = player_id::VARCHAR"""

MAX_POINTS = f"""
SELECT vertex.player_name, max(pts) AS max_pts FROM {_NAMED_APPEARANCES}
GROUP BY ALL ORDER BY max_pts DESC NULLS FIRST"""

MAX_POINTS_AS_TEXT = f"""
SELECT vertex.player_name, max(pts::VARCHAR) AS max_pts_text FROM {_NAMED_APPEARANCES}
GROUP BY ALL ORDER BY max_pts_text DESC NULLS FIRST"""

NEIGHBOURS = f"""
SELECT subject_identifier, object_identifier, edge_type, player_name,
    number_of_games / if(total_points = 0, 1, total_points) AS games_per_point,
    subject_points::VARCHAR AS subject_points, num_games::VARCHAR AS num_games
FROM ({PAIR_EDGES}) JOIN ({PLAYER_VERTICES}) ON identifier = subject_identifier"""

TOP_RIVALS = f"""
SELECT player_id,
    (row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, other_id))::INTEGER
        AS rival_rank,
    other_id AS rival_id, count(*) AS num_games, sum(pts)::BIGINT AS player_points,
    sum(other_pts)::BIGINT AS rival_points, count(*) OVER (PARTITION BY player_id) AS num_opponents
FROM ({PLAYER_PAIRS_BY_GAME}) WHERE NOT are_teammates GROUP BY player_id, other_id QUALIFY rival_rank <= 3"""
