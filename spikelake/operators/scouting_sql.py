"""Scouting queries that combine statistics and regions, stated as plain SQL (DuckDB dialect).

Defaults as in the ready-to-run queries: seed 42, shortlists of 10, league
'vct-challengers' and region 'NA' where one is needed.
"""

from spikelake.operators.games_sql import GAME_BUILD_CTES
from spikelake.operators.master_sql import REGION_LOOKUP_SQL

SCOUTING_REPORT_SQL = (
    GAME_BUILD_CTES
    + f""",
region_lookup AS ({REGION_LOOKUP_SQL}),
pool AS (SELECT DISTINCT league_alias, player_id FROM game_stats),
shortlist AS (
    SELECT league_alias, player_id FROM pool
    QUALIFY row_number() OVER (
        PARTITION BY league_alias ORDER BY md5('42:' || CAST(player_id AS VARCHAR)), player_id
    ) <= 10
),
region_sets AS (
    SELECT player_id, list_sort(list(DISTINCT league_region)) AS regions
    FROM region_lookup WHERE league_region IS NOT NULL GROUP BY player_id
)
SELECT s.league_alias, s.player_id, s.year, s.esports_game_id, s.damage_dealt, s.damage_taken, s.players_killed,
    CASE WHEN s.team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role,
    coalesce(r.regions, []) AS regions
FROM game_stats s
JOIN shortlist l ON l.league_alias = s.league_alias AND l.player_id = s.player_id
LEFT JOIN region_sets r ON r.player_id = s.player_id
"""
)

RANDOM_PLAYERS_IN_REGION_SQL = (
    GAME_BUILD_CTES
    + f""",
region_lookup AS ({REGION_LOOKUP_SQL})
SELECT player_id FROM (
    SELECT DISTINCT s.player_id FROM game_stats s
    WHERE s.league_alias = 'vct-challengers'
      AND s.player_id IN (SELECT player_id FROM region_lookup WHERE league_region = 'NA')
)
ORDER BY md5('42:' || CAST(player_id AS VARCHAR)), player_id LIMIT 5
"""
)

STATEMENTS = {
}
