"""Explicit schemas of the landed tables and of the JSON shapes inside them."""

from pyspark.sql import types as T

_KV = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))

LEAGUES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("league_alias", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

TOURNAMENTS = T.StructType(
    [
        T.StructField("tournament_id", T.LongType()),
        T.StructField("league_alias", T.StringType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("league_alias", T.StringType()),
        T.StructField("record_pos", T.LongType()),
        T.StructField("home_league_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("acronym", T.StringType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("league_alias", T.StringType()),
        T.StructField("record_pos", T.LongType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

GAME_MAPPINGS = T.StructType(
    [
        T.StructField("platform_game_id", T.StringType()),
        T.StructField("league_alias", T.StringType()),
        T.StructField("record_pos", T.LongType()),
        T.StructField("esports_game_id", T.StringType()),
        T.StructField("tournament_id", T.StringType()),
        T.StructField("team_mapping", _KV),
        T.StructField("participant_mapping", _KV),
    ]
)

GAME_EVENTS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("event_pos", T.LongType()),
        T.StructField("event_json", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

TABLES = {
    "leagues": LEAGUES,
    "tournaments": TOURNAMENTS,
    "teams": TEAMS,
    "players": PLAYERS,
    "game_mappings": GAME_MAPPINGS,
    "game_events": GAME_EVENTS,
    "lake_files": LAKE_FILES,
}

GAME_STATS = T.StructType(
    [
        T.StructField("tournament_id", T.LongType()),
        T.StructField("esports_game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_mode", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("damage_dealt", T.LongType()),
        T.StructField("damage_taken", T.LongType()),
        T.StructField("players_killed", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("league_alias", T.StringType()),
    ]
)
GAME_STATS_COLUMNS = [f.name for f in GAME_STATS.fields]

# The stored table also has the game's map; it is NULL in partitions written before maps were stored.
STORED_GAME_STATS = T.StructType([*GAME_STATS.fields, T.StructField("map_name", T.StringType())])

GAME_AUDIT = T.StructType(
    [
        T.StructField("league_alias", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("platform_game_id", T.StringType()),
        T.StructField("esports_game_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("events_kept", T.LongType()),
        T.StructField("joined_rows", T.LongType()),
        T.StructField("summary_rows", T.LongType()),
    ]
)
GAME_AUDIT_COLUMNS = [f.name for f in GAME_AUDIT.fields]

PLAYER_REGION = T.StructType([T.StructField("league_region", T.StringType()), T.StructField("player_id", T.LongType())])

# JSON shapes inside one event object. Only the fields the operators read are
# declared, so the parser skips everything else.
EVENT_FIELDS = "map<string,string>"
EVENT_METADATA = "struct<sequenceNumber:bigint,wallTime:string,gameTime:bigint,currentGamePhase:struct<roundNumber:bigint>>"
DAMAGE_PAYLOAD = (
    "struct<causerId:struct<value:bigint>,victimId:struct<value:bigint>,damageDealt:double,killEvent:boolean,"
    "location:string>"
)
CONFIGURATION_PAYLOAD = (
    "struct<spikeMode:struct<currentRound:bigint,attackingTeam:struct<value:bigint>>,"
    "teams:array<struct<teamId:struct<value:bigint>,playersInTeam:array<struct<value:bigint>>>>,"
    "selectedMap:struct<displayName:string>>"
)
ROUND_ENDED_PAYLOAD = "struct<roundNumber:bigint,winningTeam:struct<value:bigint>>"
ACTION_PAYLOAD = "struct<playerId:struct<value:bigint>,planterId:struct<value:bigint>>"
SNAPSHOT_PAYLOAD = "struct<players:array<struct<playerId:struct<value:bigint>,position:struct<x:double,y:double>>>>"

# Raw master and mapping records as they appear in the feed's JSON arrays. Ids
# are read as text, which accepts quoted and bare numbers alike.
RAW_LEAGUE = "struct<league_id:string,name:string,region:string>"
RAW_TOURNAMENT = "struct<id:string,league_id:string,name:string,status:string,time_zone:string>"
RAW_TEAM = "struct<id:string,home_league_id:string,name:string,acronym:string>"
RAW_PLAYER = (
    "struct<id:string,home_team_id:string,handle:string,first_name:string,last_name:string,status:string>"
)
RAW_MAPPING = (
    "struct<platformGameId:string,esportsGameId:string,tournamentId:string,"
    "teamMapping:map<string,string>,participantMapping:map<string,string>>"
)
