"""Decoding of raw game-event rows.

Each row of `game_events` holds one event object as JSON text. The event type
is the first key that is neither `metadata` nor `platformGameId`, in the
text's key order, and that key holds the payload. The text is parsed once into
an ordered `map<string,string>` (nested values stay JSON text); only the
payloads the statistics need are parsed a second time, with narrow schemas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelake.functions.events import (
    NOISE_EVENTS,
    event_name,
    game_file_filter,
    game_file_keys,
    round_half_even,
    unwrap_values,
)
from spikelake.sources import schemas

FILE_KEY = ("league_alias", "year", "platform_game_id")
"""A game file: folder alias, year folder and platform game id, all taken from the path."""


def _parsed_once(event_json: str) -> Column:
    """The event's fields, from a generator of one row.

    Filters on the event's name then stay above the parse, instead of being
    pushed to the scan with a second parse of their own.
    """
    return F.explode(F.array(F.from_json(event_json, schemas.EVENT_FIELDS)))


def parse_events(raw: DataFrame) -> DataFrame:
    """One row per raw row with the game keys of its path, its event name and JSON parts.

    `parsed` is False for text that is not a JSON object; `name` is NULL for
    such rows and for objects without a payload key. Rows whose path is not a
    game file path are dropped.
    """
    fields = raw.select(
        "file_path",
        "event_pos",
        *game_file_keys(F.col("file_path")),
        _parsed_once("event_json").alias("_fields"),
    ).filter(F.col("league_alias").isNotNull())
    named = fields.withColumn("name", event_name(F.col("_fields")))
    return named.select(
        "file_path",
        "event_pos",
        *FILE_KEY,
        F.col("_fields").isNotNull().alias("parsed"),
        "name",
        F.try_element_at("_fields", F.lit("metadata")).alias("metadata"),
        F.try_element_at("_fields", F.col("name")).alias("payload"),
    )


def decoded_events(raw: DataFrame) -> DataFrame:
    """Typed event table without noise: one row per distinct (file_path, event_pos).

    Rows that do not parse or lack a payload key are left out; the audit
    reports their games. Unknown event types stay.
    """
    meta = F.from_json("metadata", schemas.EVENT_METADATA)
    return (
        parse_events(raw)
        .filter(F.col("name").isNotNull() & ~F.col("name").isin(*NOISE_EVENTS))
        .dropDuplicates(["file_path", "event_pos"])
        .select(
            *FILE_KEY,
            "file_path",
            "event_pos",
            meta["sequenceNumber"].alias("seq_num"),
            "name",
            "metadata",
            "payload",
        )
    )


def event_facts(
    raw: DataFrame, leagues: Iterable[str] | None = None, years: Iterable[int] | None = None
) -> DataFrame:
    """Narrow typed facts of every non-noise event, plus rows that failed to decode.

    Reads the raw rows of the requested folders and years (one path test per
    row, no key extraction: file_path is the game key downstream). Columns:
    file_path, event_pos, name (NULL for a decoding fault), round_num (the
    metadata round), then the typed fields of damage, configuration, round-end,
    game-end, ability and plant payloads (NULL for other types) and `damage_fault`, the status a
    damage event with a missing field causes.
    """
    fields = raw.filter(game_file_filter(F.col("file_path"), leagues, years)).select(
        "file_path", "event_pos", _parsed_once("event_json").alias("_fields")
    )
    named = fields.withColumn("name", event_name(F.col("_fields"))).select(
        "file_path",
        "event_pos",
        "name",
        F.try_element_at("_fields", F.lit("metadata")).alias("metadata"),
        F.try_element_at("_fields", F.col("name")).alias("payload"),
    )
    kept = named.filter(F.col("name").isNull() | ~F.col("name").isin(*NOISE_EVENTS))
    is_damage = F.col("name") == "damageEvent"
    is_config = F.col("name") == "configuration"
    is_end = F.col("name").isin("roundEnded", "gameDecided")
    is_action = F.col("name").isin("abilityUsed", "spikePlanted")
    typed = kept.select(
        "file_path",
        "event_pos",
        "name",
        F.from_json("metadata", schemas.EVENT_METADATA).alias("_meta"),
        F.when(is_damage, F.from_json("payload", schemas.DAMAGE_PAYLOAD)).alias("_dmg"),
        F.when(is_damage, F.json_object_keys("payload")).alias("_dmg_keys"),
        F.when(is_config, F.from_json("payload", schemas.CONFIGURATION_PAYLOAD)).alias("_cfg"),
        F.when(is_end, F.from_json("payload", schemas.ROUND_ENDED_PAYLOAD)).alias("_end"),
        F.when(is_action, F.from_json("payload", schemas.ACTION_PAYLOAD)).alias("_act"),
    )
    round_num = F.col("_meta.currentGamePhase.roundNumber")
    dmg_keys = F.col("_dmg_keys")
    # Fields are read in this order; the first one missing decides the fault.
    damage_fault = (
        F.when(~is_damage, F.lit(None))
        .when(round_num.isNull(), F.lit("malformed_game"))
        .when(~F.coalesce(F.array_contains(dmg_keys, "causerId"), F.lit(False)), F.lit("missing_causer"))
        .when(F.col("_dmg.causerId").isNull(), F.lit("malformed_game"))
        .when(F.col("_dmg.victimId").isNull(), F.lit("malformed_game"))
        .when(F.col("_dmg.damageDealt").isNull(), F.lit("malformed_game"))
        .when(~F.coalesce(F.array_contains(dmg_keys, "killEvent"), F.lit(False)), F.lit("malformed_game"))
    )
    teams = F.transform(
        F.col("_cfg.teams"),
        lambda t: F.struct(
            t["teamId"]["value"].alias("team_num"), unwrap_values(t["playersInTeam"]).alias("players")
        ),
    )
    return typed.select(
        "file_path",
        "event_pos",
        "name",
        round_num.alias("round_num"),
        F.col("_meta.wallTime").alias("wall_time"),
        F.col("_meta.gameTime").alias("game_time"),
        F.col("_dmg.causerId.value").alias("causer_num"),
        F.col("_dmg.victimId.value").alias("victim_num"),
        round_half_even(F.col("_dmg.damageDealt")).alias("damage"),
        F.when(is_damage, F.coalesce(F.col("_dmg.killEvent"), F.lit(False))).alias("kill_event"),
        damage_fault.alias("damage_fault"),
        F.when(is_damage, F.coalesce(F.array_contains(dmg_keys, "causerId"), F.lit(False))).alias("has_causer_key"),
        F.col("_cfg.spikeMode.currentRound").alias("config_round"),
        F.col("_cfg.spikeMode.attackingTeam.value").alias("attacking_team"),
        teams.alias("teams"),
        F.col("_cfg.selectedMap.displayName").alias("map_name"),
        F.col("_end.roundNumber").alias("ended_round"),
        F.col("_end.winningTeam.value").alias("winning_team"),
        F.col("_dmg.location").alias("hit_location"),
        F.coalesce("_act.playerId.value", "_act.planterId.value").alias("actor_num"),
    )


def snapshots(raw: DataFrame, leagues: Iterable[str] | None = None, years: Iterable[int] | None = None) -> DataFrame:
    """Where the players stood at each snapshot event: file_path, round_num, event_pos and positions.

    `positions` holds player_num, x and y of every player whose place the
    snapshot gives. Rows without the word in their text are not parsed.
    """
    named_so = F.col("event_json").contains("snapshot")
    fields = raw.filter(game_file_filter(F.col("file_path"), leagues, years) & named_so).select(
        "file_path", "event_pos", _parsed_once("event_json").alias("_fields")
    )
    typed = fields.filter(event_name(F.col("_fields")) == "snapshot").select(
        "file_path",
        "event_pos",
        F.from_json(F.try_element_at("_fields", F.lit("metadata")), schemas.EVENT_METADATA).alias("_meta"),
        F.from_json(F.try_element_at("_fields", F.lit("snapshot")), schemas.SNAPSHOT_PAYLOAD).alias("_seen"),
    )
    places = F.transform(
        "_seen.players",
        lambda p: F.struct(p["playerId"]["value"].alias("player_num"), p["position"]["x"].alias("x"), p["position"]["y"].alias("y")),
    )
    known = F.filter(places, lambda p: p["player_num"].isNotNull() & p["x"].isNotNull() & p["y"].isNotNull())
    return typed.select("file_path", F.col("_meta.currentGamePhase.roundNumber").alias("round_num"), "event_pos", known.alias("positions"))


def lists_a_player(teams) -> F.Column:
    """True when any team of a configuration lists at least one player."""
    return F.coalesce(F.exists(teams, lambda t: F.coalesce(F.size(t["players"]), F.lit(0)) > 0), F.lit(False))


def configurations(facts: DataFrame) -> DataFrame:
    """Every configuration event with round, attacking team, line-ups and map, in in-game numbers."""
    return facts.filter(F.col("name") == "configuration").select(
        "file_path",
        "event_pos",
        F.col("config_round").alias("round_num"),
        "attacking_team",
        "teams",
        "map_name",
        lists_a_player(F.col("teams")).alias("lists_player"),
    )


def first_round_configurations(configs: DataFrame) -> DataFrame:
    """Per game file and round, the first configuration in file order that lists a player.

    Sequence numbers play no part. min_by aggregates map-side, so a file with
    thousands of rounds spreads over many tasks.
    """
    return (
        configs.filter(F.col("lists_player") & F.col("round_num").isNotNull())
        .groupBy("file_path", "round_num")
        .agg(F.min_by(F.struct("event_pos", "attacking_team", "teams"), F.col("event_pos")).alias("_first"))
        .select("file_path", "round_num", "_first.event_pos", "_first.attacking_team", "_first.teams")
    )


def game_maps(configs: DataFrame) -> DataFrame:
    """The map of each game file: selectedMap of its first configuration by event_pos."""
    return (
        configs.groupBy("file_path")
        .agg(F.min_by(F.struct("map_name"), F.col("event_pos")).alias("_first"))
        .select("file_path", F.col("_first.map_name").alias("map_name"))
    )


def round_results(facts: DataFrame) -> DataFrame:
    """Winning in-game team number of each round: its first roundEnded event by event_pos."""
    return (
        facts.filter((F.col("name") == "roundEnded") & F.col("ended_round").isNotNull())
        .groupBy("file_path", F.col("ended_round").alias("round_num"))
        .agg(F.min_by(F.struct("winning_team"), F.col("event_pos")).alias("_first"))
        .select("file_path", "round_num", F.col("_first.winning_team").alias("winning_team"))
    )


def name_counts(parsed: DataFrame) -> DataFrame:
    """Events and files per folder, year and event name, noise included.

    Rows are deduplicated on (file_path, event_pos) first; counting per file
    and then per name keeps one very large file from landing in one task.
    """
    per_file = (
        parsed.select("file_path", "event_pos", *FILE_KEY, "name")
        .dropDuplicates(["file_path", "event_pos"])
        .groupBy("league_alias", "year", "name", "file_path")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return per_file.groupBy("league_alias", "year", "name").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("files")
    )
