"""The statistics build stated as plain SQL (DuckDB dialect) over the landed tables.

The statements are a second, independent statement of what the build
returns, used by the tests to check the Spark plans. They take the default
parameters: all three league folders, year 2024 and 20 expected rows. Tables
are views named game_events, game_mappings and lake_files.
"""

# A strict decimal 64-bit integer after trimming spaces.
_IS_ID = "coalesce(regexp_full_match(trim({x}), '[+-]?[0-9]+') AND TRY_CAST(trim({x}) AS BIGINT) IS NOT NULL, false)"


def _is_id(x: str) -> str:
    return _IS_ID.format(x=x)


def _entries_ok(col: str) -> str:
    return f"len(list_filter({col}, lambda e: NOT ({_is_id('e.key')} AND {_is_id('e.value')}))) = 0"


GAME_FILE_REGEX = r"(^|/)([^/]+)/games/([0-9]+)/([^/]+?)\.json(\.gz)?$"

GAME_BUILD_CTES = f"""
WITH
req_years AS (SELECT 2024 AS year),
req_leagues AS (SELECT unnest(['vct-challengers', 'game-changers', 'vct-international']) AS league_alias),
first_mapping AS (
    SELECT * FROM game_mappings
    QUALIFY row_number() OVER (PARTITION BY league_alias, platform_game_id ORDER BY record_pos) = 1
),
checked_mapping AS (
    SELECT *,
        CASE
            WHEN esports_game_id IS NULL OR tournament_id IS NULL OR team_mapping IS NULL OR participant_mapping IS NULL
                THEN 'malformed_mapping'
            WHEN NOT ({_is_id('esports_game_id')} AND {_is_id('tournament_id')}
                      AND {_entries_ok('team_mapping')} AND {_entries_ok('participant_mapping')})
                THEN 'invalid_mapping'
        END AS mapping_status
    FROM first_mapping
),
landed AS (
    SELECT league_alias, year, platform_game_id, min(file_path) AS file_path
    FROM (
        SELECT file_path,
            regexp_extract(file_path, '{GAME_FILE_REGEX}', 2) AS league_alias,
            TRY_CAST(regexp_extract(file_path, '{GAME_FILE_REGEX}', 3) AS INTEGER) AS year,
            regexp_extract(file_path, '{GAME_FILE_REGEX}', 4) AS platform_game_id
        FROM lake_files
        WHERE regexp_matches(file_path, '{GAME_FILE_REGEX}')
    )
    GROUP BY ALL
),
game_files AS (
    SELECT m.league_alias, y.year, m.platform_game_id,
        CASE WHEN m.mapping_status IS NULL THEN TRY_CAST(trim(m.esports_game_id) AS BIGINT) END AS esports_game_id,
        CASE WHEN m.mapping_status IS NULL THEN TRY_CAST(trim(m.tournament_id) AS BIGINT) END AS tournament_id,
        m.mapping_status, l.file_path
    FROM checked_mapping m
    CROSS JOIN req_years y
    LEFT JOIN landed l ON l.league_alias = m.league_alias AND l.year = y.year AND l.platform_game_id = m.platform_game_id
    WHERE m.league_alias IN (SELECT league_alias FROM req_leagues)
),
usable_files AS (SELECT * FROM game_files WHERE mapping_status IS NULL AND file_path IS NOT NULL),
entries AS (
    SELECT league_alias, platform_game_id, kind,
        TRY_CAST(trim(e.key) AS BIGINT) AS num, TRY_CAST(trim(e.value) AS BIGINT) AS id, idx
    FROM (
        SELECT league_alias, platform_game_id, 'team' AS kind,
            unnest(team_mapping) AS e, generate_subscripts(team_mapping, 1) AS idx
        FROM checked_mapping WHERE mapping_status IS NULL
        UNION ALL
        SELECT league_alias, platform_game_id, 'player' AS kind,
            unnest(participant_mapping) AS e, generate_subscripts(participant_mapping, 1) AS idx
        FROM checked_mapping WHERE mapping_status IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY league_alias, platform_game_id, kind, num ORDER BY idx DESC) = 1
),
raw_rows AS (
    SELECT DISTINCT file_path, event_pos, event_json FROM game_events
    WHERE file_path IN (SELECT file_path FROM usable_files)
),
named AS (
    SELECT file_path, event_pos, event_json,
        CASE WHEN json_valid(event_json) AND json_type(event_json) = 'OBJECT' THEN
            list_filter(json_keys(event_json), lambda k: k NOT IN ('metadata', 'platformGameId'))[1]
        END AS name
    FROM raw_rows
),
decode_faults AS (SELECT file_path, min(event_pos) AS pos FROM named WHERE name IS NULL GROUP BY ALL),
kept AS (
    SELECT file_path, count(*) AS events_kept FROM named
    WHERE name IS NOT NULL AND name NOT IN ('snapshot', 'observerTarget') GROUP BY ALL
),
damage_raw AS (
    SELECT file_path, event_pos,
        TRY_CAST(event_json -> '$.metadata.currentGamePhase' ->> 'roundNumber' AS BIGINT) AS round_num,
        event_json -> '$.damageEvent' AS p
    FROM named WHERE name = 'damageEvent'
),
damage AS (
    SELECT file_path, event_pos, round_num,
        TRY_CAST(p -> '$.causerId' ->> 'value' AS BIGINT) AS causer_num,
        TRY_CAST(p -> '$.victimId' ->> 'value' AS BIGINT) AS victim_num,
        CAST(round_even(TRY_CAST(p ->> 'damageDealt' AS DOUBLE), 0) AS BIGINT) AS damage,
        CASE WHEN coalesce(TRY_CAST(p ->> 'killEvent' AS BOOLEAN), false) THEN 1 ELSE 0 END AS is_kill,
        CASE
            WHEN round_num IS NULL THEN 'malformed_game'
            WHEN NOT list_contains(json_keys(p), 'causerId') THEN 'missing_causer'
            WHEN json_type(p -> '$.causerId') IS DISTINCT FROM 'OBJECT' THEN 'malformed_game'
            WHEN json_type(p -> '$.victimId') IS DISTINCT FROM 'OBJECT' THEN 'malformed_game'
            WHEN TRY_CAST(p ->> 'damageDealt' AS DOUBLE) IS NULL THEN 'malformed_game'
            WHEN NOT list_contains(json_keys(p), 'killEvent') THEN 'malformed_game'
        END AS fault
    FROM damage_raw
),
config AS (
    SELECT file_path, event_pos,
        TRY_CAST(p -> '$.spikeMode' ->> 'currentRound' AS BIGINT) AS round_num,
        TRY_CAST(p -> '$.spikeMode.attackingTeam' ->> 'value' AS BIGINT) AS attacking_team,
        p -> '$.teams' AS teams,
        p -> '$.selectedMap' ->> 'displayName' AS map_name
    FROM (SELECT file_path, event_pos, event_json -> '$.configuration' AS p FROM named WHERE name = 'configuration')
),
config_teams AS (
    SELECT c.file_path, c.event_pos, c.round_num, c.attacking_team, t.team AS team
    FROM config c, unnest(CASE WHEN json_type(c.teams) = 'ARRAY' THEN json_extract(c.teams, '$[*]') ELSE [] END) AS t(team)
),
config_players AS (
    SELECT ct.file_path, ct.event_pos, ct.round_num, ct.attacking_team,
        TRY_CAST(ct.team -> '$.teamId' ->> 'value' AS BIGINT) AS team_num,
        TRY_CAST(pl.player ->> 'value' AS BIGINT) AS player_num
    FROM config_teams ct,
        unnest(CASE WHEN json_type(ct.team -> '$.playersInTeam') = 'ARRAY'
                    THEN json_extract(ct.team, '$.playersInTeam[*]') ELSE [] END) AS pl(player)
),
roster_configs AS (
    SELECT file_path, round_num, min(event_pos) AS roster_pos
    FROM config_players WHERE round_num IS NOT NULL GROUP BY ALL
),
rosters AS (
    SELECT u.league_alias, u.year, u.platform_game_id, u.esports_game_id, u.file_path, cp.event_pos, cp.round_num,
        te.id AS team_id, CASE WHEN cp.team_num = cp.attacking_team THEN 'A' ELSE 'D' END AS team_mode, pe.id AS player_id
    FROM config_players cp
    JOIN roster_configs r ON r.file_path = cp.file_path AND r.round_num = cp.round_num AND r.roster_pos = cp.event_pos
    JOIN usable_files u ON u.file_path = cp.file_path
    LEFT JOIN entries te ON te.league_alias = u.league_alias AND te.platform_game_id = u.platform_game_id
        AND te.kind = 'team' AND te.num = cp.team_num
    LEFT JOIN entries pe ON pe.league_alias = u.league_alias AND pe.platform_game_id = u.platform_game_id
        AND pe.kind = 'player' AND pe.num = cp.player_num
),
hits AS (
    SELECT u.league_alias, u.year, u.platform_game_id, u.esports_game_id, u.tournament_id, u.file_path,
        d.event_pos, d.round_num, ce.id AS causer_id, ve.id AS victim_id, d.damage, d.is_kill
    FROM damage d
    JOIN usable_files u ON u.file_path = d.file_path
    LEFT JOIN entries ce ON ce.league_alias = u.league_alias AND ce.platform_game_id = u.platform_game_id
        AND ce.kind = 'player' AND ce.num = d.causer_num
    LEFT JOIN entries ve ON ve.league_alias = u.league_alias AND ve.platform_game_id = u.platform_game_id
        AND ve.kind = 'player' AND ve.num = d.victim_num
    WHERE d.fault IS NULL
),
faults AS (
    SELECT file_path, event_pos AS pos, 0 AS prio, fault AS status FROM damage WHERE fault IS NOT NULL
    UNION ALL
    SELECT c.file_path, c.event_pos, 0, 'malformed_game'
    FROM config c LEFT JOIN roster_configs r ON r.file_path = c.file_path AND r.round_num = c.round_num
    WHERE c.round_num IS NULL
       OR ((r.roster_pos IS NULL OR c.event_pos <= r.roster_pos)
           AND (c.attacking_team IS NULL OR json_type(c.teams) IS DISTINCT FROM 'ARRAY'))
    UNION ALL
    SELECT file_path, event_pos, 1, 'unmapped_id' FROM rosters WHERE team_id IS NULL OR player_id IS NULL
    UNION ALL
    SELECT file_path, event_pos, 1, 'unmapped_id' FROM hits WHERE causer_id IS NULL OR victim_id IS NULL
),
first_fault AS (
    SELECT file_path, status FROM faults
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY pos, prio) = 1
),
ledger AS (
    SELECT league_alias, year, platform_game_id, esports_game_id, tournament_id, file_path, event_pos,
        'causer' AS ledger_role, round_num, causer_id AS player_id,
        damage AS damage_dealt, 0 AS damage_taken, is_kill AS players_killed
    FROM hits
    UNION ALL
    SELECT league_alias, year, platform_game_id, esports_game_id, tournament_id, file_path, event_pos,
        'victim', round_num, victim_id, 0, damage, 0
    FROM hits
),
joined AS (
    SELECT l.*, r.team_id, r.team_mode
    FROM ledger l
    JOIN rosters r ON r.file_path = l.file_path AND r.round_num = l.round_num AND r.player_id = l.player_id
),
summary AS (
    SELECT file_path, team_id, team_mode, player_id,
        CAST(sum(damage_dealt) AS BIGINT) AS damage_dealt,
        CAST(sum(damage_taken) AS BIGINT) AS damage_taken,
        CAST(sum(players_killed) AS BIGINT) AS players_killed
    FROM joined GROUP BY ALL
),
joined_counts AS (SELECT file_path, count(*) AS joined_rows FROM joined GROUP BY ALL),
summary_counts AS (SELECT file_path, count(*) AS summary_rows FROM summary GROUP BY ALL),
audit AS (
    SELECT g.league_alias, g.year, g.platform_game_id, g.esports_game_id, g.tournament_id, g.file_path,
        CASE
            WHEN g.mapping_status IS NOT NULL THEN g.mapping_status
            WHEN g.file_path IS NULL THEN 'file_missing'
            WHEN df.file_path IS NOT NULL THEN 'malformed_game'
            WHEN ff.status IS NOT NULL THEN ff.status
            WHEN coalesce(sc.summary_rows, 0) <> 20 THEN 'bad_cardinality'
            ELSE 'ok'
        END AS status,
        coalesce(k.events_kept, 0) AS events_kept,
        coalesce(jc.joined_rows, 0) AS joined_rows,
        coalesce(sc.summary_rows, 0) AS summary_rows
    FROM game_files g
    LEFT JOIN decode_faults df ON df.file_path = g.file_path
    LEFT JOIN first_fault ff ON ff.file_path = g.file_path
    LEFT JOIN kept k ON k.file_path = g.file_path
    LEFT JOIN joined_counts jc ON jc.file_path = g.file_path
    LEFT JOIN summary_counts sc ON sc.file_path = g.file_path
),
healthy AS (SELECT * FROM audit WHERE status IN ('ok', 'bad_cardinality')),
game_stats AS (
    SELECT a.tournament_id, a.esports_game_id, s.team_id, s.team_mode, s.player_id,
        s.damage_dealt, s.damage_taken, s.players_killed, a.year, a.league_alias
    FROM summary s JOIN audit a ON a.file_path = s.file_path
    WHERE a.status = 'ok'
)
"""

GAME_STATS_SQL = GAME_BUILD_CTES + "SELECT * FROM game_stats"

GAME_AUDIT_SQL = (
    GAME_BUILD_CTES
    + """
SELECT league_alias, year, platform_game_id, esports_game_id, status,
    CASE WHEN status IN ('ok', 'bad_cardinality') THEN events_kept END AS events_kept,
    CASE WHEN status IN ('ok', 'bad_cardinality') THEN joined_rows END AS joined_rows,
    CASE WHEN status IN ('ok', 'bad_cardinality') THEN summary_rows END AS summary_rows
FROM audit
"""
)

ROUND_ROSTERS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT r.league_alias, r.year, r.platform_game_id, r.esports_game_id, r.round_num, r.team_id, r.team_mode, r.player_id
FROM rosters r JOIN healthy h ON h.file_path = r.file_path
"""
)

DAMAGE_EVENTS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT x.league_alias, x.year, x.platform_game_id, x.esports_game_id, x.tournament_id, x.event_pos, x.round_num,
    x.causer_id, x.victim_id, x.damage, x.is_kill
FROM hits x JOIN healthy h ON h.file_path = x.file_path
"""
)

DAMAGE_LEDGER_SQL = (
    GAME_BUILD_CTES
    + """
SELECT l.league_alias, l.year, l.platform_game_id, l.esports_game_id, l.tournament_id, l.event_pos, l.ledger_role,
    l.round_num, l.player_id, CAST(l.damage_dealt AS BIGINT) AS damage_dealt,
    CAST(l.damage_taken AS BIGINT) AS damage_taken, CAST(l.players_killed AS BIGINT) AS players_killed
FROM ledger l JOIN healthy h ON h.file_path = l.file_path
"""
)

ROUND_DAMAGE_SQL = (
    GAME_BUILD_CTES
    + """
SELECT j.league_alias, j.year, j.platform_game_id, j.esports_game_id, j.tournament_id, j.event_pos, j.ledger_role,
    j.round_num, j.team_id, j.team_mode, j.player_id, CAST(j.damage_dealt AS BIGINT) AS damage_dealt,
    CAST(j.damage_taken AS BIGINT) AS damage_taken, CAST(j.players_killed AS BIGINT) AS players_killed
FROM joined j JOIN healthy h ON h.file_path = j.file_path
"""
)

GAME_SUMMARY_SQL = (
    GAME_BUILD_CTES
    + """
SELECT h.league_alias, h.year, h.platform_game_id, h.tournament_id, h.esports_game_id,
    s.team_id, s.team_mode, s.player_id, s.damage_dealt, s.damage_taken, s.players_killed
FROM summary s JOIN healthy h ON h.file_path = s.file_path
"""
)

COMPLETE_GAMES_SQL = (
    GAME_BUILD_CTES
    + """
SELECT h.league_alias, h.year, h.platform_game_id, h.tournament_id, h.esports_game_id,
    s.team_id, s.team_mode, s.player_id, s.damage_dealt, s.damage_taken, s.players_killed
FROM summary s JOIN healthy h ON h.file_path = s.file_path
WHERE h.summary_rows = 20
"""
)

FAULTY_GAMES_SQL = (
    GAME_BUILD_CTES
    + """
SELECT g.league_alias, g.year, g.platform_game_id, min(r.event_pos) AS first_fault_pos,
    count(DISTINCT r.event_pos) AS fault_events
FROM game_files g
JOIN (SELECT DISTINCT file_path, event_pos, event_json FROM game_events) r ON r.file_path = g.file_path
WHERE CASE WHEN json_valid(r.event_json) AND json_type(r.event_json) = 'OBJECT' THEN
        list_filter(json_keys(r.event_json), lambda k: k NOT IN ('metadata', 'platformGameId'))[1] = 'damageEvent'
        AND NOT list_contains(json_keys(r.event_json -> '$.damageEvent'), 'causerId')
    ELSE false END
GROUP BY ALL
"""
)

AUDIT_STATUS_COUNTS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT league_alias, year, status, count(*) AS games,
    CAST(sum(CASE WHEN status IN ('ok', 'bad_cardinality') THEN events_kept END) AS BIGINT) AS event_rows
FROM audit GROUP BY ALL
"""
)

RANKED_GAME_SUMMARY_SQL = (
    GAME_BUILD_CTES
    + """
SELECT *, row_number() OVER (
    PARTITION BY league_alias, year, esports_game_id ORDER BY damage_dealt, team_id, team_mode, player_id
) AS dealt_rank
FROM game_stats
"""
)

GAME_DAMAGE_BALANCE_SQL = (
    GAME_BUILD_CTES
    + """
SELECT league_alias, year, esports_game_id,
    CAST(sum(damage_dealt) AS BIGINT) AS damage_dealt, CAST(sum(damage_taken) AS BIGINT) AS damage_taken,
    CAST(sum(players_killed) AS BIGINT) AS players_killed, sum(damage_dealt) = sum(damage_taken) AS balanced
FROM game_stats GROUP BY ALL
"""
)

DROPPED_LEDGER_ROWS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT l.league_alias, l.year, l.platform_game_id, l.round_num, count(*) AS dropped_rows,
    CAST(sum(l.damage_dealt + l.damage_taken) AS BIGINT) AS dropped_damage,
    bool_or(rc.file_path IS NOT NULL) AS has_roster
FROM ledger l
JOIN healthy h ON h.file_path = l.file_path
LEFT JOIN roster_configs rc ON rc.file_path = l.file_path AND rc.round_num = l.round_num
WHERE NOT EXISTS (
    SELECT 1 FROM rosters r
    WHERE r.file_path = l.file_path AND r.round_num = l.round_num AND r.player_id = l.player_id
)
GROUP BY ALL
"""
)

PLAYER_TOTALS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT league_alias, player_id,
    count(DISTINCT (year, esports_game_id)) AS games,
    count(DISTINCT CASE WHEN team_mode = 'A' THEN (year, esports_game_id) END) AS attack_games,
    count(DISTINCT CASE WHEN team_mode = 'D' THEN (year, esports_game_id) END) AS defense_games,
    CAST(sum(damage_dealt) AS BIGINT) AS damage_dealt, CAST(sum(damage_taken) AS BIGINT) AS damage_taken,
    CAST(sum(players_killed) AS BIGINT) AS players_killed
FROM game_stats GROUP BY ALL
"""
)

TOURNAMENT_PLAYER_TOTALS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT s.league_alias, s.tournament_id, s.player_id, t.name AS tournament_name, t.status AS tournament_status,
    count(DISTINCT CASE WHEN s.esports_game_id IS NOT NULL THEN (s.year, s.esports_game_id) END) AS games,
    CAST(sum(s.damage_dealt) AS BIGINT) AS damage_dealt, CAST(sum(s.damage_taken) AS BIGINT) AS damage_taken,
    CAST(sum(s.players_killed) AS BIGINT) AS players_killed
FROM game_stats s
LEFT JOIN tournaments t ON t.league_alias = s.league_alias AND t.tournament_id = s.tournament_id
GROUP BY ALL
"""
)

MAP_STATS_SQL = (
    GAME_BUILD_CTES
    + """,
game_map AS (
    SELECT file_path, map_name FROM config
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY event_pos) = 1
)
SELECT a.league_alias, m.map_name, s.player_id, s.team_mode,
    count(DISTINCT (a.year, a.esports_game_id)) AS games,
    CAST(sum(s.damage_dealt) AS BIGINT) AS damage_dealt, CAST(sum(s.damage_taken) AS BIGINT) AS damage_taken,
    CAST(sum(s.players_killed) AS BIGINT) AS players_killed
FROM summary s
JOIN audit a ON a.file_path = s.file_path AND a.status = 'ok'
LEFT JOIN game_map m ON m.file_path = s.file_path
GROUP BY ALL
"""
)

PISTOL_ROUND_STATS_SQL = (
    GAME_BUILD_CTES
    + """,
round_end AS (
    SELECT file_path, TRY_CAST(event_json -> '$.roundEnded' ->> 'roundNumber' AS BIGINT) AS round_num,
        TRY_CAST(event_json -> '$.roundEnded.winningTeam' ->> 'value' AS BIGINT) AS winning_team
    FROM named WHERE name = 'roundEnded'
    QUALIFY row_number() OVER (
        PARTITION BY file_path, TRY_CAST(event_json -> '$.roundEnded' ->> 'roundNumber' AS BIGINT) ORDER BY event_pos
    ) = 1
),
pistol_sums AS (
    SELECT file_path, round_num, player_id, sum(damage_dealt) AS dd, sum(damage_taken) AS dt, sum(players_killed) AS pk
    FROM joined WHERE round_num IN (1, 13) GROUP BY ALL
)
SELECT a.league_alias, a.year, a.esports_game_id, r.round_num, r.player_id, r.team_id, r.team_mode,
    CAST(coalesce(p.dd, 0) AS BIGINT) AS damage_dealt, CAST(coalesce(p.dt, 0) AS BIGINT) AS damage_taken,
    CAST(coalesce(p.pk, 0) AS BIGINT) AS players_killed,
    CASE WHEN we.id IS NULL THEN NULL ELSE we.id = r.team_id END AS round_won
FROM rosters r
JOIN audit a ON a.file_path = r.file_path AND a.status = 'ok'
LEFT JOIN pistol_sums p ON p.file_path = r.file_path AND p.round_num = r.round_num AND p.player_id = r.player_id
LEFT JOIN round_end e ON e.file_path = r.file_path AND e.round_num = r.round_num
LEFT JOIN entries we ON we.league_alias = a.league_alias AND we.platform_game_id = a.platform_game_id
    AND we.kind = 'team' AND we.num = e.winning_team
WHERE r.round_num IN (1, 13)
"""
)

ROUND_WIN_RATES_SQL = (
    GAME_BUILD_CTES
    + """,
round_end AS (
    SELECT file_path, TRY_CAST(event_json -> '$.roundEnded' ->> 'roundNumber' AS BIGINT) AS round_num,
        TRY_CAST(event_json -> '$.roundEnded.winningTeam' ->> 'value' AS BIGINT) AS winning_team
    FROM named WHERE name = 'roundEnded'
    QUALIFY row_number() OVER (
        PARTITION BY file_path, TRY_CAST(event_json -> '$.roundEnded' ->> 'roundNumber' AS BIGINT) ORDER BY event_pos
    ) = 1
),
sides AS (SELECT DISTINCT file_path, round_num, team_id, team_mode FROM rosters),
side_rounds AS (
    SELECT a.league_alias, s.team_id, s.team_mode, e.winning_team,
        CASE WHEN we.id = s.team_id THEN 1 ELSE 0 END AS won
    FROM sides s
    JOIN audit a ON a.file_path = s.file_path AND a.status = 'ok'
    LEFT JOIN round_end e ON e.file_path = s.file_path AND e.round_num = s.round_num
    LEFT JOIN entries we ON we.league_alias = a.league_alias AND we.platform_game_id = a.platform_game_id
        AND we.kind = 'team' AND we.num = e.winning_team
)
SELECT league_alias, team_id, team_mode, count(*) AS rounds_played, count(winning_team) AS rounds_decided,
    CAST(sum(won) AS BIGINT) AS rounds_won, round(sum(won) / nullif(count(winning_team), 0), 4) AS win_rate
FROM side_rounds GROUP BY ALL
"""
)

SIDE_PROFILES_SQL = (
    GAME_BUILD_CTES
    + """,
per_game AS (
    SELECT league_alias, player_id, team_mode, year, esports_game_id,
        sum(damage_dealt) AS d, sum(damage_taken) AS t, sum(players_killed) AS k
    FROM game_stats GROUP BY ALL
)
SELECT league_alias, player_id, CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role,
    count(*) AS games, avg(d) AS avg_damage_dealt, avg(t) AS avg_damage_taken, avg(k) AS avg_players_killed
FROM per_game GROUP BY ALL
"""
)

LEAGUE_POOL_SIZES_SQL = (
    GAME_BUILD_CTES
    + """
SELECT l.league_alias, count(DISTINCT s.player_id) AS players, count(DISTINCT CASE WHEN s.esports_game_id IS NOT NULL THEN (s.year, s.esports_game_id) END) AS games
FROM req_leagues l LEFT JOIN game_stats s ON s.league_alias = l.league_alias
GROUP BY ALL
"""
)

PLAYERS_IN_LEAGUE_SQL = GAME_BUILD_CTES + "SELECT DISTINCT player_id FROM game_stats WHERE league_alias = 'vct-challengers'"

RANDOM_PLAYERS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT player_id FROM (SELECT DISTINCT player_id FROM game_stats WHERE league_alias = 'vct-challengers')
ORDER BY md5('42:' || CAST(player_id AS VARCHAR)), player_id LIMIT 10
"""
)

PLAYER_STATS_SQL = (
    GAME_BUILD_CTES
    + """
SELECT year, esports_game_id, player_id, damage_dealt, damage_taken, players_killed,
    CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role
FROM game_stats WHERE league_alias = 'vct-challengers' AND player_id IN (SELECT player_id FROM players)
"""
)

PLAYER_STATS_BY_YEAR_SQL = (
    GAME_BUILD_CTES
    + """
SELECT year, esports_game_id, player_id, damage_dealt, damage_taken, players_killed,
    CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role
FROM game_stats WHERE league_alias = 'vct-challengers' AND player_id IN (SELECT player_id FROM players) AND year IN (2024)
"""
)

STATEMENTS = {
    "build_game_stats": GAME_STATS_SQL,
    "game_audit": GAME_AUDIT_SQL,
    "round_rosters": ROUND_ROSTERS_SQL,
    "damage_events": DAMAGE_EVENTS_SQL,
    "damage_ledger": DAMAGE_LEDGER_SQL,
    "round_damage": ROUND_DAMAGE_SQL,
    "game_summary": GAME_SUMMARY_SQL,
    "complete_games": COMPLETE_GAMES_SQL,
    "faulty_games": FAULTY_GAMES_SQL,
    "audit_status_counts": AUDIT_STATUS_COUNTS_SQL,
    "ranked_game_summary": RANKED_GAME_SUMMARY_SQL,
    "game_damage_balance": GAME_DAMAGE_BALANCE_SQL,
    "dropped_ledger_rows": DROPPED_LEDGER_ROWS_SQL,
    "player_totals": PLAYER_TOTALS_SQL,
    "tournament_player_totals": TOURNAMENT_PLAYER_TOTALS_SQL,
    "map_stats": MAP_STATS_SQL,
    "pistol_round_stats": PISTOL_ROUND_STATS_SQL,
    "round_win_rates": ROUND_WIN_RATES_SQL,
    "side_profiles": SIDE_PROFILES_SQL,
    "build_game_stats_incremental": GAME_STATS_SQL,
    "compact_game_stats": GAME_STATS_SQL,
}
