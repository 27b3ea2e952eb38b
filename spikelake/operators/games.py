"""Game statistics: raw events and mapping records to per-game, per-side player totals.

All games of all requested folders and years go through one plan. A game file
is keyed by its path (league_alias, year and platform_game_id come from it).
The plan is shaped for very large inputs:

* each event row is parsed once (`event_facts`); downstream steps read narrow
  typed columns only;
* repeated rows are removed after a single exchange on (file_path, round),
  and the per-round ledger aggregate reuses that partitioning, so hits are
  shuffled once and one long file spreads over its rounds;
* the mapping join happens on per-round aggregates, not on events;
* tables with rows for every round are joined by sorting both sides: as Parquet
  files they are so small that Spark would otherwise send them whole to every
  task, where they are fifty times larger;
* everything per game (faults, counts, status) is a small aggregate keyed by
  file path, and the row-count gate is a window over at most a few dozen rows
  per game.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelake import DEFAULT_YEARS, EXPECTED_SUMMARY_ROWS, LEAGUES
from spikelake.functions.events import game_file_keys
from spikelake.functions.labels import kill_flag, side
from spikelake.operators import events as ev
from spikelake.operators.mappings import typed_first_mappings
from spikelake.sources.schemas import GAME_STATS_COLUMNS

FILE_KEY = ev.FILE_KEY

HEALTHY = ("ok", "bad_cardinality")
"""Statuses of games whose rosters and hits are meaningful."""

STOPPING = ("malformed_mapping", "malformed_game", "unmapped_id")
"""Statuses at which a strict build stops before writing anything."""


def landed_game_files(lake_files: DataFrame) -> DataFrame:
    """One landed file per game file key; a plain .json wins over .json.gz."""
    return (
        lake_files.select("file_path", *game_file_keys(F.col("file_path")))
        .filter(F.col("league_alias").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(F.min("file_path").alias("file_path"))
    )


def _fault(pos: Column, priority: int, status: str) -> list[Column]:
    return [pos.alias("fault_pos"), F.lit(priority).alias("fault_priority"), F.lit(status).alias("fault_status")]


class GameBuild:
    """Lazily built DataFrames of one statistics build over the given tables.

    Parameters are those of a default build: league folders (all three by
    default), year folders ([2024] by default) and the number of summary rows a
    complete game has (20). Properties are cached per instance so that every
    consumer of an intermediate result shares one logical plan.
    """

    def __init__(
        self,
        events: DataFrame,
        mappings: DataFrame,
        lake_files: DataFrame,
        leagues: Iterable[str] | None = None,
        years: Iterable[int] | None = None,
        expected_rows: int = EXPECTED_SUMMARY_ROWS,
        facts: DataFrame | None = None,
    ):
        self.events_raw = events
        self.mappings_raw = mappings
        self.lake_files = lake_files
        self.leagues = list(LEAGUES if leagues is None else leagues)
        self.years = [int(y) for y in (DEFAULT_YEARS if years is None else years)]
        self.expected_rows = int(expected_rows)
        self._given_facts = facts

    def pin(self, name: str, df: DataFrame) -> None:
        """Use `df` (e.g. a materialised copy) as the result named `name` from now on.

        Only results not yet used by another one can be pinned, so that every
        consumer sees the same copy.
        """
        if not isinstance(type(self).__dict__.get(name), cached_property):
            raise AttributeError(name)
        self.__dict__[name] = df

    # ------------------------------------------------------------------ inputs

    @cached_property
    def facts(self) -> DataFrame:
        """Typed facts of the requested files' events; a materialised copy if one was given."""
        if self._given_facts is not None:
            return self._given_facts
        return ev.event_facts(self.events_raw, self.leagues, self.years)

    @cached_property
    def games(self) -> DataFrame:
        """Every expected game file: first mapping record per game times requested year.

        `reason` is the mapping fault, `file_path` the landed file (NULL if none).
        """
        first = typed_first_mappings(self.mappings_raw).filter(F.col("league_alias").isin(self.leagues))
        years = F.explode(F.array(*[F.lit(y) for y in self.years]))
        expected = first.select("*", years.alias("year"))
        return expected.join(landed_game_files(self.lake_files), list(FILE_KEY), "left")

    @cached_property
    def mapped_files(self) -> DataFrame:
        """Landed game files with a usable mapping: the files whose events are read."""
        return self.games.filter(F.col("reason").isNull() & F.col("file_path").isNotNull()).select(
            "file_path", *FILE_KEY, "esports_game_id", "tournament_id", "team_mapping", "participant_mapping"
        )

    # ------------------------------------------------------------ event tables

    @cached_property
    def distinct_facts(self) -> DataFrame:
        """Decoded non-noise events, one row per (file_path, event_pos).

        Repeated rows are exact copies, so a distinct over the columns the
        ledger and the counts read removes them. It is a hash aggregate that
        runs map-side before its exchange, so a file delivered many times
        over collapses in every input task instead of sending all its copies
        to one task.
        """
        return (
            self.facts.filter(F.col("name").isNotNull())
            .select(
                "file_path", "round_num", "event_pos", "name", "causer_num", "victim_num", "damage", "kill_event",
                "damage_fault",
            )
            .distinct()
        )

    @cached_property
    def configs(self) -> DataFrame:
        return ev.configurations(self.facts)

    @cached_property
    def first_configs(self) -> DataFrame:
        return ev.first_round_configurations(self.configs)

    @cached_property
    def hits(self) -> DataFrame:
        """Distinct damage events without missing fields, in in-game numbers."""
        return self.distinct_facts.filter((F.col("name") == "damageEvent") & F.col("damage_fault").isNull()).select(
            "file_path", "round_num", "event_pos", "causer_num", "victim_num", "damage", "kill_event"
        )

    @cached_property
    def ledger_by_number(self) -> DataFrame:
        """Ledger sums per file, round and in-game player number, with row count and first hit."""
        rows = self.hits.select(
            "file_path",
            "round_num",
            "event_pos",
            F.inline(
                F.array(
                    F.struct(
                        F.col("causer_num").alias("player_num"),
                        F.col("damage").alias("damage_dealt"),
                        F.lit(0).cast("bigint").alias("damage_taken"),
                        kill_flag(F.col("kill_event")).cast("bigint").alias("players_killed"),
                    ),
                    F.struct(
                        F.col("victim_num").alias("player_num"),
                        F.lit(0).cast("bigint").alias("damage_dealt"),
                        F.col("damage").alias("damage_taken"),
                        F.lit(0).cast("bigint").alias("players_killed"),
                    ),
                )
            ),
        )
        return rows.groupBy("file_path", "round_num", "player_num").agg(
            F.sum("damage_dealt").alias("damage_dealt"),
            F.sum("damage_taken").alias("damage_taken"),
            F.sum("players_killed").alias("players_killed"),
            F.count(F.lit(1)).alias("ledger_rows"),
            F.min("event_pos").alias("first_pos"),
        )

    @cached_property
    def ledger_by_player(self) -> DataFrame:
        """Per-round ledger sums with the global player id the mapping gives (NULL if unmapped)."""
        maps = self.mapped_files.select("file_path", "participant_mapping")
        return self.ledger_by_number.join(maps, "file_path", "inner").select(
            "file_path",
            "round_num",
            "player_num",
            F.try_element_at("participant_mapping", F.col("player_num")).alias("player_id"),
            "damage_dealt",
            "damage_taken",
            "players_killed",
            "ledger_rows",
            "first_pos",
        )

    @cached_property
    def rosters_by_number(self) -> DataFrame:
        """Roster rows of each round's defining configuration, with ids resolved (NULL if unmapped)."""
        maps = self.mapped_files.select("file_path", "team_mapping", "participant_mapping")
        teams = self.first_configs.join(maps, "file_path", "inner").select(
            "file_path", "round_num", "event_pos", "attacking_team", "team_mapping", "participant_mapping",
            F.explode("teams").alias("team"),
        )
        players = teams.select(
            "file_path",
            "round_num",
            "event_pos",
            "attacking_team",
            "team_mapping",
            "participant_mapping",
            F.col("team.team_num").alias("team_num"),
            F.explode("team.players").alias("player_num"),
        )
        return players.select(
            "file_path",
            "round_num",
            "event_pos",
            "team_num",
            "player_num",
            F.try_element_at("team_mapping", F.col("team_num")).alias("team_id"),
            side(F.col("team_num"), F.col("attacking_team")).alias("team_mode"),
            F.try_element_at("participant_mapping", F.col("player_num")).alias("player_id"),
        )

    # ------------------------------------------------------------------ faults

    @cached_property
    def decode_faults(self) -> DataFrame:
        """Files with a row that is not a JSON object or has no payload key."""
        return (
            self.facts.filter(F.col("name").isNull())
            .groupBy("file_path")
            .agg(F.min("event_pos").alias("decode_fault_pos"))
        )

    @cached_property
    def event_faults(self) -> DataFrame:
        """The earliest faulty event of each file and the status it causes."""
        damage = self.facts.filter(F.col("damage_fault").isNotNull()).select(
            "file_path",
            F.col("event_pos").alias("fault_pos"),
            F.lit(0).alias("fault_priority"),
            F.col("damage_fault").alias("fault_status"),
        )
        configs = self.configs.join(
            self.first_configs.select("file_path", "round_num", F.col("event_pos").alias("roster_pos")).hint("merge"),
            ["file_path", "round_num"],
            "left",
        )
        read_fully = F.col("roster_pos").isNull() | (F.col("event_pos") <= F.col("roster_pos"))
        config_bad = F.col("round_num").isNull() | (
            read_fully & (F.col("attacking_team").isNull() | F.col("teams").isNull())
        )
        config = configs.filter(config_bad).select("file_path", *_fault(F.col("event_pos"), 0, "malformed_game"))
        roster = self.rosters_by_number.filter(F.col("team_id").isNull() | F.col("player_id").isNull()).select(
            "file_path", *_fault(F.col("event_pos"), 1, "unmapped_id")
        )
        ledger = self.ledger_by_player.filter(F.col("player_id").isNull()).select(
            "file_path", *_fault(F.col("first_pos"), 1, "unmapped_id")
        )
        faults = damage.unionByName(config).unionByName(roster).unionByName(ledger)
        return (
            faults.groupBy("file_path")
            .agg(F.min(F.struct("fault_pos", "fault_priority", "fault_status")).alias("_f"))
            .select("file_path", F.col("_f.fault_pos").alias("fault_pos"), F.col("_f.fault_status").alias("fault_status"))
        )

    @cached_property
    def missing_causer_faults(self) -> DataFrame:
        """Per file: damage events without a causerId key, in any round."""
        return (
            self.facts.filter((F.col("name") == "damageEvent") & ~F.col("has_causer_key"))
            .groupBy("file_path")
            .agg(F.min("event_pos").alias("first_fault_pos"), F.count_distinct("event_pos").alias("fault_events"))
        )

    # ------------------------------------------------------------- statistics

    @cached_property
    def joined(self) -> DataFrame:
        """Per-round ledger sums matched to roster rows by game, round and player id."""
        ledger = self.ledger_by_player.filter(F.col("player_id").isNotNull()).drop("player_num", "first_pos")
        rosters = self.rosters_by_number.filter(F.col("team_id").isNotNull() & F.col("player_id").isNotNull()).select(
            "file_path", "round_num", "player_id", "team_id", "team_mode"
        )
        return ledger.join(rosters.hint("merge"), ["file_path", "round_num", "player_id"], "inner")

    @cached_property
    def summary(self) -> DataFrame:
        """Sums per file, team, side and player, with the file's row and joined-row counts."""
        sums = self.joined.groupBy("file_path", "team_id", "team_mode", "player_id").agg(
            F.sum("damage_dealt").alias("damage_dealt"),
            F.sum("damage_taken").alias("damage_taken"),
            F.sum("players_killed").alias("players_killed"),
            F.sum("ledger_rows").alias("joined_rows"),
        )
        per_file = Window.partitionBy("file_path")
        return sums.select(
            "*",
            F.count(F.lit(1)).over(per_file).alias("file_summary_rows"),
            F.sum("joined_rows").over(per_file).alias("file_joined_rows"),
        )

    @cached_property
    def file_counts(self) -> DataFrame:
        events = self.facts.filter(F.col("name").isNotNull()).select("file_path", "event_pos").distinct()
        return events.groupBy("file_path").agg(F.count(F.lit(1)).alias("events_kept"))

    @cached_property
    def summary_counts(self) -> DataFrame:
        return self.summary.groupBy("file_path").agg(
            F.first("file_summary_rows").alias("summary_rows"), F.first("file_joined_rows").alias("joined_rows")
        )

    @cached_property
    def audit_full(self) -> DataFrame:
        """The audit with internal columns (file_path, tournament_id, fault position)."""
        g = self.games.select(
            *FILE_KEY, "file_path", "esports_game_id", "tournament_id", F.col("reason").alias("mapping_status")
        )
        # Games without a file share the key NULL and have nothing to join.
        missing = g.filter(F.col("file_path").isNull())
        a = (
            g.filter(F.col("file_path").isNotNull())
            .join(self.decode_faults, "file_path", "left")
            .join(self.event_faults, "file_path", "left")
            .join(self.file_counts, "file_path", "left")
            .join(self.summary_counts, "file_path", "left")
            .unionByName(missing, allowMissingColumns=True)
        )
        summary_rows = F.coalesce(F.col("summary_rows"), F.lit(0))
        status = F.coalesce(
            F.col("mapping_status"),
            F.when(F.col("file_path").isNull(), F.lit("file_missing")),
            F.when(F.col("decode_fault_pos").isNotNull(), F.lit("malformed_game")),
            F.col("fault_status"),
            F.when(summary_rows != F.lit(self.expected_rows), F.lit("bad_cardinality")),
            F.lit("ok"),
        )
        a = a.withColumn("status", status)
        healthy = F.col("status").isin(*HEALTHY)
        return a.select(
            *FILE_KEY,
            "file_path",
            "esports_game_id",
            "tournament_id",
            "status",
            F.when(healthy, F.coalesce(F.col("events_kept"), F.lit(0))).alias("events_kept"),
            F.when(healthy, F.coalesce(F.col("joined_rows"), F.lit(0))).alias("joined_rows"),
            F.when(healthy, summary_rows).alias("summary_rows"),
        )

    @cached_property
    def audit(self) -> DataFrame:
        """One row per expected game file: status and row counts."""
        return self.audit_full.select(
            *FILE_KEY, "esports_game_id", "status", F.col("events_kept").cast("bigint"),
            F.col("joined_rows").cast("bigint"), F.col("summary_rows").cast("bigint"),
        )

    @cached_property
    def healthy_files(self) -> DataFrame:
        return self.audit_full.filter(F.col("status").isin(*HEALTHY)).select(
            "file_path", *FILE_KEY, "esports_game_id", "tournament_id"
        )

    @cached_property
    def accepted_summary(self) -> DataFrame:
        """Summary rows of games whose status is ok, with game keys."""
        ok = self.audit_full.filter(F.col("status") == "ok").select(
            "file_path", *FILE_KEY, "esports_game_id", "tournament_id"
        )
        return self.summary.join(ok, "file_path", "inner")

    @cached_property
    def stats(self) -> DataFrame:
        """The game statistics rows: one per accepted game, team, side and player."""
        return self.accepted_summary.select(*GAME_STATS_COLUMNS)

    @cached_property
    def stats_with_maps(self) -> DataFrame:
        """The statistics rows with the map that each game was played on, as they are stored."""
        return self.accepted_summary.join(ev.game_maps(self.configs), "file_path", "left").select(*GAME_STATS_COLUMNS, "map_name")

    @cached_property
    def game_starts(self) -> DataFrame:
        """Earliest event wall time (ISO text, UTC) of each mapped game file."""
        starts = self.facts.groupBy("file_path").agg(F.min("wall_time").alias("game_start"))
        return starts.join(self.mapped_files.select("file_path", *FILE_KEY, "esports_game_id"), "file_path").select(
            "league_alias", "year", "esports_game_id", "game_start"
        )

    # ------------------------------------------------------- per-game detail

    @cached_property
    def round_rosters(self) -> DataFrame:
        return self.rosters_by_number.join(self.healthy_files, "file_path", "inner").select(
            *FILE_KEY, "esports_game_id", "round_num", "team_id", "team_mode", "player_id"
        )

    @cached_property
    def damage_events(self) -> DataFrame:
        files = self.healthy_files.join(
            self.mapped_files.select("file_path", "participant_mapping"), "file_path", "inner"
        )
        # Joined by round, so that the hits of one very long file are spread over its rounds.
        rounds = self.hits.select("file_path", "round_num").distinct().join(files, "file_path", "inner")
        return self.hits.join(rounds.hint("merge"), ["file_path", "round_num"], "inner").select(
            *FILE_KEY,
            "esports_game_id",
            "tournament_id",
            "event_pos",
            "round_num",
            F.try_element_at("participant_mapping", F.col("causer_num")).alias("causer_id"),
            F.try_element_at("participant_mapping", F.col("victim_num")).alias("victim_id"),
            "damage",
            kill_flag(F.col("kill_event")).alias("is_kill"),
        )

    @cached_property
    def damage_ledger(self) -> DataFrame:
        keys = [*FILE_KEY, "esports_game_id", "tournament_id", "event_pos"]
        return self.damage_events.select(
            *keys,
            F.inline(
                F.array(
                    F.struct(
                        F.lit("causer").alias("ledger_role"),
                        F.col("round_num"),
                        F.col("causer_id").alias("player_id"),
                        F.col("damage").alias("damage_dealt"),
                        F.lit(0).cast("bigint").alias("damage_taken"),
                        F.col("is_kill").cast("bigint").alias("players_killed"),
                    ),
                    F.struct(
                        F.lit("victim").alias("ledger_role"),
                        F.col("round_num"),
                        F.col("victim_id").alias("player_id"),
                        F.lit(0).cast("bigint").alias("damage_dealt"),
                        F.col("damage").alias("damage_taken"),
                        F.lit(0).cast("bigint").alias("players_killed"),
                    ),
                )
            ),
        )

    @cached_property
    def round_damage(self) -> DataFrame:
        rosters = self.round_rosters.select(*FILE_KEY, "round_num", "player_id", "team_id", "team_mode")
        return self.damage_ledger.join(rosters.hint("merge"), [*FILE_KEY, "round_num", "player_id"], "inner").select(
            *FILE_KEY,
            "esports_game_id",
            "tournament_id",
            "event_pos",
            "ledger_role",
            "round_num",
            "team_id",
            "team_mode",
            "player_id",
            "damage_dealt",
            "damage_taken",
            "players_killed",
        )

    @cached_property
    def game_summary(self) -> DataFrame:
        """Summary rows of healthy games, before the row-count gate."""
        healthy = self.healthy_files.select("file_path", *FILE_KEY, "esports_game_id", "tournament_id")
        return self.summary.join(healthy, "file_path", "inner").select(
            *FILE_KEY,
            "tournament_id",
            "esports_game_id",
            "team_id",
            "team_mode",
            "player_id",
            "damage_dealt",
            "damage_taken",
            "players_killed",
            F.col("file_summary_rows").alias("summary_rows"),
        )
