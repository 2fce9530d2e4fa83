"""DuckDB reference SQL for the ``networks`` queries that can be expressed in SQL."""

from tallyhouse.queries.graph_sql import APPEARANCES, PLAYER_PAIRS_BY_GAME

_NETWORK_CTES = f"""players AS (
    SELECT player_id, count(*) AS listings FROM ({APPEARANCES}) GROUP BY player_id
), links AS MATERIALIZED (
    SELECT DISTINCT player_id, other_id FROM ({PLAYER_PAIRS_BY_GAME}) WHERE are_teammates
)"""

COMPONENTS = f"""
WITH RECURSIVE {_NETWORK_CTES}, reached(player_id, origin) AS (
    SELECT player_id, player_id FROM players
    WHERE player_id NOT IN (SELECT player_id FROM links WHERE other_id < player_id)
    UNION SELECT other_id, origin FROM reached JOIN links USING (player_id)
)
SELECT player_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY player_id"""

HOPS = f"""
WITH RECURSIVE {_NETWORK_CTES}, origin AS (
    SELECT player_id FROM players ORDER BY listings DESC, player_id LIMIT 1
), reached(player_id, hops, via_id) USING KEY (player_id) AS (
    SELECT player_id, 0, NULL::BIGINT FROM origin
    UNION ALL
    SELECT other_id, min(hops) + 1, min(player_id) FROM reached JOIN links USING (player_id)
    WHERE other_id NOT IN (SELECT player_id FROM recurring.reached) GROUP BY other_id
)
SELECT player_id, (FROM origin) AS source_id, hops, via_id
FROM players LEFT JOIN reached USING (player_id)"""

TRIANGLES = f"""
WITH {_NETWORK_CTES}, degrees AS (
    SELECT player_id, count(other_id) AS degree
    FROM players LEFT JOIN links USING (player_id) GROUP BY player_id
), closed AS (
    SELECT a.player_id, count(*) AS found
    FROM links a JOIN links b ON a.player_id = b.player_id AND a.other_id < b.other_id
    JOIN links c ON c.player_id = a.other_id AND c.other_id = b.other_id GROUP BY a.player_id
)
SELECT player_id, degree, coalesce(found, 0) AS triangles,
    if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees LEFT JOIN closed USING (player_id)"""
