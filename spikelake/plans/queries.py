"""Ready-to-run queries over a lake root: each function takes (spark, root) and returns a DataFrame.

`root` is the folder holding the landed tables (`{root}/{table}.parquet`).
Queries that read stored tables first run the job that writes them, into a
fresh folder under the session's shared checkpoint folder, exactly as a
scheduled build followed by a lookup would. Parameters are the library
defaults: all three league folders, year 2024, 20 summary rows per game,
shortlists of 10 drawn with seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake import LEAGUES
from spikelake.functions.events import game_file_keys
from spikelake.operators import analytics, composition, effects, lake as lake_ops, mappings, master, rounds
from spikelake.operators import events as ev
from spikelake.operators.games import FILE_KEY, GameBuild
from spikelake.plans import build as jobs
from spikelake.plans.staging import new_run_folder
from spikelake.sources import stored
from spikelake.sources.tables import Lake

SEED = 42
SHORTLIST = 10
SCOUTED_LEAGUE = LEAGUES[0]
SCOUTED_REGION = "NA"
REGION_SHORTLIST = 5


def _lake(spark: SparkSession, root: str) -> Lake:
    return Lake(spark, root)


def _staged(spark: SparkSession, root: str, **params) -> GameBuild:
    lake = _lake(spark, root)
    work = new_run_folder(spark, "query")
    return jobs.staged_build(spark, lake.game_events, lake.game_mappings, lake.lake_files, work, **params)


def _stored_build(spark: SparkSession, root: str, **params) -> str:
    tables = new_run_folder(spark, "tables")
    jobs.build_game_stats(spark, _lake(spark, root), tables, **params)
    return tables


def _stored_stats(spark: SparkSession, root: str, **params) -> DataFrame:
    tables = _stored_build(spark, root, **params)
    return stored.read_game_stats(spark, f"{tables}/{jobs.GAME_STATS_TABLE}")


def _region_lookup(spark: SparkSession, root: str) -> DataFrame:
    table = f"{new_run_folder(spark, 'tables')}/{jobs.PLAYER_REGION_TABLE}"
    rows = jobs.build_player_regions(spark, _lake(spark, root), table)
    return master.region_lookup(rows).persist()


# ---------------------------------------------------------------- mappings


def typed_mappings(spark: SparkSession, root: str) -> DataFrame:
    return mappings.typed_mappings(_lake(spark, root).game_mappings)


def invalid_mappings(spark: SparkSession, root: str) -> DataFrame:
    return mappings.invalid_mappings(_lake(spark, root).game_mappings)


def repeated_mappings(spark: SparkSession, root: str) -> DataFrame:
    return mappings.repeated_mappings(_lake(spark, root).game_mappings)


# ------------------------------------------------------------------ events


def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.decoded_events(_lake(spark, root).game_events)


def event_name_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.name_counts(ev.parse_events(_lake(spark, root).game_events))


def _all_configs(spark: SparkSession, root: str) -> DataFrame:
    facts = ev.event_facts(_lake(spark, root).game_events)
    return ev.configurations(facts).dropDuplicates(["file_path", "event_pos"])


def round_configurations(spark: SparkSession, root: str) -> DataFrame:
    configs = _all_configs(spark, root)
    return configs.select(*game_file_keys(F.col("file_path")), "event_pos", "round_num", "attacking_team", "teams")


def first_round_configurations(spark: SparkSession, root: str) -> DataFrame:
    first = ev.first_round_configurations(_all_configs(spark, root))
    return first.select(*game_file_keys(F.col("file_path")), "round_num", "event_pos", "attacking_team")


# ------------------------------------------------------------- game build


def round_rosters(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).round_rosters


def damage_events(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).damage_events


def damage_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).damage_ledger


def faulty_games(spark: SparkSession, root: str) -> DataFrame:
    b = _staged(spark, root)
    landed = b.games.filter(F.col("file_path").isNotNull()).select("file_path", *FILE_KEY)
    return landed.join(b.missing_causer_faults, "file_path", "inner").select(
        *FILE_KEY, "first_fault_pos", "fault_events"
    )


def round_damage(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).round_damage


def game_summary(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).game_summary.drop("summary_rows")


def complete_games(spark: SparkSession, root: str, expected_rows: int = 20) -> DataFrame:
    summary = _staged(spark, root).game_summary
    return summary.filter(F.col("summary_rows") == F.lit(int(expected_rows))).drop("summary_rows")


def dropped_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    b = _staged(spark, root)
    keys = [*FILE_KEY, "round_num", "player_id"]
    dropped = b.damage_ledger.join(b.round_rosters.select(*keys).distinct(), keys, "left_anti")
    per_round = dropped.groupBy(*FILE_KEY, "round_num").agg(
        F.count(F.lit(1)).alias("dropped_rows"),
        F.sum(F.col("damage_dealt") + F.col("damage_taken")).alias("dropped_damage"),
    )
    rounds = b.first_configs.join(b.healthy_files.select("file_path", *FILE_KEY), "file_path").select(
        *FILE_KEY, "round_num", F.lit(True).alias("has_roster")
    )
    return per_round.join(rounds, [*FILE_KEY, "round_num"], "left").select(
        *FILE_KEY, "round_num", "dropped_rows", "dropped_damage",
        F.coalesce(F.col("has_roster"), F.lit(False)).alias("has_roster"),
    )


def build_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return _stored_stats(spark, root)


def game_audit(spark: SparkSession, root: str) -> DataFrame:
    tables = _stored_build(spark, root)
    return stored.read_game_audit(spark, f"{tables}/{jobs.GAME_AUDIT_TABLE}")


def audit_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.status_counts(game_audit(spark, root))


def ranked_game_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ranked_game_summary(_stored_stats(spark, root))


def game_damage_balance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.game_damage_balance(_stored_stats(spark, root))


def merge_game_stats(spark: SparkSession, root: str) -> DataFrame:
    """Merge today's default build into a table first built over all years with a 10-row gate."""
    lake = _lake(spark, root)
    tables = new_run_folder(spark, "tables")
    years = [r[0] for r in lake.lake_files.select(game_file_keys(F.col("file_path"))[1]).distinct().collect()
             if r[0] is not None]
    jobs.build_game_stats(spark, lake, tables, years=sorted(years), expected_rows=10)
    b = _staged(spark, root)
    return jobs.merge_game_stats(spark, tables, b.stats, b.audit)


def compact_game_stats(spark: SparkSession, root: str) -> DataFrame:
    tables = _stored_build(spark, root)
    table = f"{tables}/{jobs.GAME_STATS_TABLE}"
    jobs.compact_table(spark, table)
    return stored.read_game_stats(spark, table)


# ------------------------------------------------------------ master data


def teams_deduped(spark: SparkSession, root: str) -> DataFrame:
    return master.teams_deduped(_lake(spark, root).teams)


def players_deduped(spark: SparkSession, root: str) -> DataFrame:
    return master.players_deduped(_lake(spark, root).players)


def league_tournaments(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return master.league_tournaments(lake.leagues, lake.tournaments)


def build_fixture_data(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return master.fixture_data(lake.leagues, lake.tournaments, lake.teams, lake.players)


def build_player_regions(spark: SparkSession, root: str) -> DataFrame:
    table = f"{new_run_folder(spark, 'tables')}/{jobs.PLAYER_REGION_TABLE}"
    return jobs.build_player_regions(spark, _lake(spark, root), table)


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _region_lookup(spark, root)


def multi_region_players(spark: SparkSession, root: str) -> DataFrame:
    return master.multi_region_players(_region_lookup(spark, root))


def orphan_master_records(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return master.orphan_master_records(lake.leagues, lake.teams, lake.players)


# -------------------------------------------------------------------- lake


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return lake_ops.missing_files(spark, lake.game_mappings, lake.lake_files)


def unmapped_game_files(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return lake_ops.unmapped_game_files(lake.game_events, lake.game_mappings, lake.lake_files)


# ---------------------------------------------------------------- scouting


def _requested_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every player id of the player records, repeats included: known and unknown ids alike."""
    return _lake(spark, root).players.select("player_id")


# --------------------------------------------------------------- analytics


def player_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_totals(_stored_stats(spark, root))


def tournament_player_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tournament_player_totals(_stored_stats(spark, root), _lake(spark, root).tournaments)


def map_stats(spark: SparkSession, root: str) -> DataFrame:
    b = _staged(spark, root)
    return analytics.map_stats(b.accepted_summary, ev.game_maps(b.configs))


def pistol_round_stats(spark: SparkSession, root: str) -> DataFrame:
    return _pistol_rounds(_staged(spark, root))


def _pistol_rounds(b: GameBuild) -> DataFrame:
    accepted = b.audit_full.filter(F.col("status") == "ok").select("file_path", *FILE_KEY, "esports_game_id")
    accepted = accepted.join(b.mapped_files.select("file_path", "team_mapping"), "file_path")
    rosters = b.rosters_by_number.select("file_path", "round_num", "team_id", "team_mode", "player_id")
    return analytics.pistol_round_stats(rosters, b.joined, ev.round_results(b.facts), accepted)


def round_win_rates(spark: SparkSession, root: str) -> DataFrame:
    b = _staged(spark, root)
    accepted = b.audit_full.filter(F.col("status") == "ok").select("file_path", "league_alias")
    accepted = accepted.join(b.mapped_files.select("file_path", "team_mapping"), "file_path")
    rosters = b.rosters_by_number.select("file_path", "round_num", "team_id", "team_mode")
    return analytics.round_win_rates(rosters, ev.round_results(b.facts), accepted)


def side_profiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.side_profiles(_stored_stats(spark, root))


def leadership_ranking(spark: SparkSession, root: str) -> DataFrame:
    b = _staged(spark, root)
    own = effects.round_effects(rounds.line_up_results(rounds.played_rounds(b)))
    return analytics.leaders(own, _pistol_rounds(b))


def stat_trend_annotation(spark: SparkSession, root: str) -> DataFrame:
    b = _staged(spark, root)
    return analytics.stat_trend_annotation(b.stats, b.game_starts)


# ------------------------------------------------------------------ rounds


def role_metrics(spark: SparkSession, root: str) -> DataFrame:
    """What each player did on either side, to justify the role they are given."""
    return rounds.role_metrics(_staged(spark, root))


def duel_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Players of each league rated by their duels and the strength of their opponents."""
    return effects.duel_ratings(rounds.duels(_staged(spark, root)))


def round_effects(spark: SparkSession, root: str) -> DataFrame:
    """Each player's own effect on winning rounds."""
    return effects.round_effects(rounds.line_up_results(rounds.played_rounds(_staged(spark, root))))


def kill_impact(spark: SparkSession, root: str) -> DataFrame:
    """Kills and deaths by how much they changed the chance to win the round."""
    return rounds.kill_impact(_staged(spark, root))


def tournament_standings(spark: SparkSession, root: str) -> DataFrame:
    """The table of every tournament, from who won each game and round."""
    return rounds.tournament_standings(_staged(spark, root))


def teammate_trades(spark: SparkSession, root: str) -> DataFrame:
    """How often teammates avenge each other within seconds."""
    return rounds.teammate_trades(_staged(spark, root))


def kill_positions(spark: SparkSession, root: str, cell: float = 1000) -> DataFrame:
    """Where on each map attackers and defenders kill and die."""
    return rounds.kill_positions(_staged(spark, root), cell)
