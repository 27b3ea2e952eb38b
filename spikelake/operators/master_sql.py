"""Master data, mapping, lake and event-profile queries stated as plain SQL (DuckDB dialect).

Second statements of what those queries return, used by the tests. Views are
named after the landed tables.
"""

from spikelake.operators.games_sql import GAME_BUILD_CTES, GAME_FILE_REGEX, _entries_ok, _is_id

_MAPPING_CHECK = f"""
SELECT *,
    CASE
        WHEN esports_game_id IS NULL OR tournament_id IS NULL OR team_mapping IS NULL OR participant_mapping IS NULL
            THEN 'malformed_mapping'
        WHEN NOT ({_is_id('esports_game_id')} AND {_is_id('tournament_id')}
                  AND {_entries_ok('team_mapping')} AND {_entries_ok('participant_mapping')})
            THEN 'invalid_mapping'
    END AS reason,
    CASE
        WHEN esports_game_id IS NULL THEN 'esports_game_id'
        WHEN tournament_id IS NULL THEN 'tournament_id'
        WHEN team_mapping IS NULL THEN 'team_mapping'
        WHEN participant_mapping IS NULL THEN 'participant_mapping'
        WHEN NOT {_is_id('esports_game_id')} THEN 'esports_game_id'
        WHEN NOT {_is_id('tournament_id')} THEN 'tournament_id'
        WHEN NOT {_entries_ok('team_mapping')} THEN 'team_mapping'
        WHEN NOT {_entries_ok('participant_mapping')} THEN 'participant_mapping'
    END AS field
FROM game_mappings
"""

INVALID_MAPPINGS_SQL = f"""
SELECT league_alias, record_pos, platform_game_id, reason, field FROM ({_MAPPING_CHECK}) WHERE reason IS NOT NULL
"""

TYPED_MAPPINGS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT m.league_alias, m.platform_game_id, m.record_pos,
    TRY_CAST(trim(m.esports_game_id) AS BIGINT) AS esports_game_id,
    TRY_CAST(trim(m.tournament_id) AS BIGINT) AS tournament_id,
    (SELECT map_from_entries(list({'key': e.num, 'value': e.id} ORDER BY e.num)) FROM entries e
     WHERE e.league_alias = m.league_alias AND e.platform_game_id = m.platform_game_id AND e.kind = 'team')
        AS team_mapping,
    (SELECT map_from_entries(list({'key': e.num, 'value': e.id} ORDER BY e.num)) FROM entries e
     WHERE e.league_alias = m.league_alias AND e.platform_game_id = m.platform_game_id AND e.kind = 'player')
        AS participant_mapping
FROM checked_mapping m WHERE m.mapping_status IS NULL
"""
)

REPEATED_MAPPINGS_SQL = """
WITH f AS (
    SELECT * FROM game_mappings
    QUALIFY row_number() OVER (PARTITION BY league_alias, platform_game_id ORDER BY record_pos) = 1
)
SELECT r.league_alias, r.platform_game_id, r.record_pos, f.record_pos AS first_record_pos,
    (r.esports_game_id IS NOT DISTINCT FROM f.esports_game_id
     AND r.tournament_id IS NOT DISTINCT FROM f.tournament_id
     AND r.team_mapping IS NOT DISTINCT FROM f.team_mapping
     AND r.participant_mapping IS NOT DISTINCT FROM f.participant_mapping) AS identical
FROM game_mappings r
JOIN f ON f.league_alias = r.league_alias AND f.platform_game_id = r.platform_game_id
WHERE r.record_pos <> f.record_pos
"""

TEAMS_DEDUPED_SQL = """
SELECT league_alias, home_league_id AS league_id, team_id, name AS team_name FROM teams
QUALIFY row_number() OVER (PARTITION BY league_alias, home_league_id, team_id ORDER BY record_pos) = 1
"""

PLAYERS_DEDUPED_SQL = """
SELECT DISTINCT league_alias, player_id, home_team_id AS team_id, handle AS player_handle,
    first_name || ' ' || last_name AS player_name, coalesce(status = 'active', false) AS player_is_active
FROM players
"""

LEAGUE_TOURNAMENTS_SQL = """
SELECT l.league_alias, l.league_id, l.name AS league_name, l.region AS league_region,
    t.tournament_id, t.name AS tournament_name, t.status AS tournament_status, t.time_zone AS tournament_tz
FROM leagues l LEFT JOIN tournaments t ON t.league_alias = l.league_alias AND t.league_id = l.league_id
"""

BUILD_FIXTURE_DATA_SQL = f"""
SELECT lt.league_alias, lt.league_id, lt.league_name, lt.league_region, lt.tournament_id, lt.tournament_name,
    lt.tournament_status, lt.tournament_tz, t.team_id, t.team_name, p.player_id, p.player_handle, p.player_name,
    p.player_is_active
FROM ({LEAGUE_TOURNAMENTS_SQL}) lt
JOIN ({TEAMS_DEDUPED_SQL}) t ON t.league_alias = lt.league_alias AND t.league_id = lt.league_id
JOIN ({PLAYERS_DEDUPED_SQL}) p ON p.league_alias = t.league_alias AND p.team_id = t.team_id
"""

BUILD_PLAYER_REGIONS_SQL = f"""
SELECT league_region, player_id FROM (
    SELECT DISTINCT league_alias, league_region, player_id FROM ({BUILD_FIXTURE_DATA_SQL})
)
"""

REGION_LOOKUP_SQL = f"SELECT DISTINCT league_region, player_id FROM ({BUILD_PLAYER_REGIONS_SQL})"

MULTI_REGION_PLAYERS_SQL = f"""
SELECT player_id, count(*) AS n_regions, list_sort(list(league_region)) AS regions
FROM ({REGION_LOOKUP_SQL}) WHERE league_region IS NOT NULL
GROUP BY player_id HAVING count(*) > 1
"""

PLAYER_REGIONS_SQL = f"""
SELECT p.player_id, r.league_region
FROM players p LEFT JOIN ({REGION_LOOKUP_SQL}) r ON r.player_id = p.player_id
"""

ORPHAN_MASTER_RECORDS_SQL = """
SELECT 'team' AS kind, t.league_alias, t.record_pos, t.team_id AS record_id, t.home_league_id AS missing_ref
FROM teams t
WHERE NOT EXISTS (SELECT 1 FROM leagues l WHERE l.league_alias = t.league_alias AND l.league_id = t.home_league_id)
UNION ALL
SELECT 'player', p.league_alias, p.record_pos, p.player_id, p.home_team_id
FROM players p
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.league_alias = p.league_alias AND t.team_id = p.home_team_id)
"""

MISSING_FILES_SQL = """
WITH folders AS (SELECT unnest(['vct-challengers', 'game-changers', 'vct-international']) AS league_alias),
expected AS (
    SELECT f.league_alias, 'master' AS kind, CAST(NULL AS INTEGER) AS year,
        f.league_alias || '/esports-data/' || n.name || '.json' AS file_path
    FROM folders f CROSS JOIN (SELECT unnest(['leagues', 'tournaments', 'teams', 'players', 'mapping_data']) AS name) n
    UNION ALL
    SELECT DISTINCT m.league_alias, 'game', 2024,
        m.league_alias || '/games/2024/' || m.platform_game_id || '.json'
    FROM game_mappings m
    WHERE m.platform_game_id IS NOT NULL AND m.league_alias IN (SELECT league_alias FROM folders)
)
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM lake_files l WHERE l.file_path = e.file_path OR l.file_path = e.file_path || '.gz')
"""

UNMAPPED_GAME_FILES_SQL = f"""
WITH landed AS (
    SELECT file_path,
        regexp_extract(file_path, '{GAME_FILE_REGEX}', 2) AS league_alias,
        TRY_CAST(regexp_extract(file_path, '{GAME_FILE_REGEX}', 3) AS INTEGER) AS year,
        regexp_extract(file_path, '{GAME_FILE_REGEX}', 4) AS platform_game_id
    FROM lake_files WHERE regexp_matches(file_path, '{GAME_FILE_REGEX}')
)
SELECT l.file_path, l.league_alias, l.year, l.platform_game_id,
    (SELECT count(DISTINCT e.event_pos) FROM game_events e WHERE e.file_path = l.file_path) AS event_rows
FROM landed l
WHERE NOT EXISTS (
    SELECT 1 FROM game_mappings m WHERE m.league_alias = l.league_alias AND m.platform_game_id = l.platform_game_id
)
"""

_EVENT_ROWS = f"""
SELECT DISTINCT file_path, event_pos, event_json,
    regexp_extract(file_path, '{GAME_FILE_REGEX}', 2) AS league_alias,
    TRY_CAST(regexp_extract(file_path, '{GAME_FILE_REGEX}', 3) AS INTEGER) AS year,
    regexp_extract(file_path, '{GAME_FILE_REGEX}', 4) AS platform_game_id,
    CASE WHEN json_valid(event_json) AND json_type(event_json) = 'OBJECT' THEN
        list_filter(json_keys(event_json), lambda k: k NOT IN ('metadata', 'platformGameId'))[1]
    END AS name
FROM game_events WHERE regexp_matches(file_path, '{GAME_FILE_REGEX}')
"""

EVENT_NAME_COUNTS_SQL = f"""
SELECT league_alias, year, name, count(*) AS events, count(DISTINCT file_path) AS files
FROM ({_EVENT_ROWS}) GROUP BY ALL
"""

ROUND_CONFIGURATIONS_SQL = f"""
WITH c AS (SELECT *, event_json -> '$.configuration' AS p FROM ({_EVENT_ROWS}) WHERE name = 'configuration')
SELECT league_alias, year, platform_game_id, event_pos,
    TRY_CAST(p -> '$.spikeMode' ->> 'currentRound' AS BIGINT) AS round_num,
    TRY_CAST(p -> '$.spikeMode.attackingTeam' ->> 'value' AS BIGINT) AS attacking_team,
    CASE WHEN json_type(p -> '$.teams') = 'ARRAY' THEN
        list_transform(
            from_json(p -> '$.teams', '[{{"teamId": {{"value": "BIGINT"}}, "playersInTeam": [{{"value": "BIGINT"}}]}}]'),
            lambda t: {{'team_num': t.teamId.value, 'players': list_transform(t.playersInTeam, lambda x: x.value)}}
        )
    END AS teams
FROM c
"""

FIRST_ROUND_CONFIGURATIONS_SQL = f"""
SELECT league_alias, year, platform_game_id, round_num, event_pos, attacking_team
FROM ({ROUND_CONFIGURATIONS_SQL})
WHERE round_num IS NOT NULL AND len(list_filter(teams, lambda t: len(t.players) > 0)) > 0
QUALIFY row_number() OVER (PARTITION BY league_alias, year, platform_game_id, round_num ORDER BY event_pos) = 1
"""

STATEMENTS = {
    "invalid_mappings": INVALID_MAPPINGS_SQL,
    "typed_mappings": TYPED_MAPPINGS_SQL,
    "repeated_mappings": REPEATED_MAPPINGS_SQL,
    "teams_deduped": TEAMS_DEDUPED_SQL,
    "players_deduped": PLAYERS_DEDUPED_SQL,
    "league_tournaments": LEAGUE_TOURNAMENTS_SQL,
    "build_fixture_data": BUILD_FIXTURE_DATA_SQL,
    "build_player_regions": BUILD_PLAYER_REGIONS_SQL,
    "region_lookup": REGION_LOOKUP_SQL,
    "multi_region_players": MULTI_REGION_PLAYERS_SQL,
    "orphan_master_records": ORPHAN_MASTER_RECORDS_SQL,
    "missing_files": MISSING_FILES_SQL,
    "unmapped_game_files": UNMAPPED_GAME_FILES_SQL,
    "event_name_counts": EVENT_NAME_COUNTS_SQL,
    "round_configurations": ROUND_CONFIGURATIONS_SQL,
    "first_round_configurations": FIRST_ROUND_CONFIGURATIONS_SQL,
}
