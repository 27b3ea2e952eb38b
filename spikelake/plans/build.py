"""Jobs that write the stored tables: statistics build, region build, merge and compaction.

A job reads the landed tables, runs one Spark plan and replaces only the
league-year partitions it rebuilt, so a rerun over the same input changes
nothing. Intermediate results that several branches read are materialised
once under the session's shared checkpoint folder and removed at the end.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake import EXPECTED_SUMMARY_ROWS
from spikelake.operators.games import STOPPING, GameBuild
from spikelake.operators.master import player_region_blocks
from spikelake.plans.staging import new_run_folder, remove_folder, stage
from spikelake.sources import stored
from spikelake.sources.schemas import GAME_AUDIT_COLUMNS
from spikelake.sources.tables import Lake

log = logging.getLogger(__name__)

GAME_STATS_TABLE = "game_stats"
GAME_AUDIT_TABLE = "game_audit"
PLAYER_REGION_TABLE = "player_region"


class BuildStopped(RuntimeError):
    """A strict build met a game fault that stops it (malformed mapping or game, unmapped id); nothing was written."""


@dataclass
class BuildOutcome:
    stats_table: str
    audit_table: str
    partitions: list[str]
    status_counts: list[tuple[str, int, str, int]]


def staged_build(
    spark: SparkSession,
    events: DataFrame | None,
    mappings: DataFrame,
    lake_files: DataFrame,
    work: str,
    leagues: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    expected_rows: int = EXPECTED_SUMMARY_ROWS,
    facts: DataFrame | None = None,
) -> GameBuild:
    """A GameBuild whose event facts, per-round tables, summary and audit are materialised under `work`.

    The facts are parsed from JSON once, or given in place of the events. The expected games (one row per game
    and year), the defining configuration of each round, the per-round ledger
    and the rosters (a few hundred rows per game each) are then written once,
    since both the summary and the fault checks of the audit read them; the
    summary (a few dozen rows per game) and the audit (one row per game) are
    small tables that the statistics and the per-game queries all read.
    """
    first = GameBuild(events, mappings, lake_files, leagues, years, expected_rows, facts=facts)
    facts = stage(first.facts, f"{work}/facts")
    build = GameBuild(events, mappings, lake_files, leagues, years, expected_rows, facts=facts)
    for name in ("games", "first_configs", "ledger_by_player", "rosters_by_number", "summary"):
        build.pin(name, stage(getattr(build, name), f"{work}/{name}"))
    build.pin("audit_full", stage(build.audit_full, f"{work}/audit"))
    return build


def status_counts(audit: DataFrame) -> DataFrame:
    """Games and kept events per league, year and status: the run summary of a build."""
    return audit.groupBy("league_alias", "year", "status").agg(
        F.count(F.lit(1)).alias("games"), F.sum("events_kept").cast("bigint").alias("event_rows")
    )


def build_game_stats(
    spark: SparkSession,
    lake: Lake,
    table_root: str,
    leagues: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    expected_rows: int = EXPECTED_SUMMARY_ROWS,
    on_error: str = "quarantine",
    fmt: str = "parquet",
) -> BuildOutcome:
    """Build the statistics table and its audit under `table_root`.

    on_error='quarantine' skips faulty games (their status is in the audit);
    on_error='fail' raises BuildStopped before anything is written if a game
    is malformed_mapping, malformed_game or unmapped_id. The requested
    league-year partitions of `table_root/game_stats` and `table_root/game_audit`
    are replaced; all other partitions are left alone.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    work = new_run_folder(spark, "build")
    try:
        build = staged_build(
            spark, lake.game_events, lake.game_mappings, lake.lake_files, work, leagues, years, expected_rows
        )
        counts = [tuple(r) for r in status_counts(build.audit).orderBy("league_alias", "year", "status").collect()]
        for alias, year, status, games, events in counts:
            log.info("build %s %s: %s games %s (%s events kept)", alias, year, games, status, events)
        if on_error == "fail":
            stopping = [c for c in counts if c[2] in STOPPING]
            if stopping:
                raise BuildStopped(f"games that stop a strict build: {stopping}")
        partitions = [(a, y) for a in build.leagues for y in build.years]
        stats_table = f"{table_root}/{GAME_STATS_TABLE}"
        audit_table = f"{table_root}/{GAME_AUDIT_TABLE}"
        written = stored.replace_build(build.stats_with_maps, build.audit, stats_table, audit_table, partitions, fmt)
        return BuildOutcome(stats_table, audit_table, written, counts)
    finally:
        remove_folder(spark, work)


def build_player_regions(spark: SparkSession, lake: Lake, table: str, fmt: str = "parquet") -> DataFrame:
    """Write the player-region table (an existing table is an error) and return its rows."""
    rows = player_region_blocks(lake.leagues, lake.teams, lake.players)
    stored.write_player_regions(rows, table, fmt)
    return stored.read_player_regions(spark, table, fmt)


def merge_game_stats(
    spark: SparkSession,
    table_root: str,
    new_stats: DataFrame,
    new_audit: DataFrame,
    fmt: str = "parquet",
    drop_renamed: bool = False,
) -> DataFrame:
    """Merge a new build into the stored table game by game and return the table after the merge.

    Every game (league_alias, year, esports_game_id) with a row in the new
    audit gets exactly the new build's rows (none unless its status is ok); all
    other rows stay as they are, duplicates included. With `drop_renamed`, a
    stored game also goes if the new audit gives its file to another game, as
    happens when a mapping record is corrected. Only the partitions holding such
    games are rewritten, statistics and audit together, so a failure leaves both
    unchanged; merging the same build twice equals merging it once.
    """
    key = ["league_alias", "year", "esports_game_id"]
    stats_table, audit_table = f"{table_root}/{GAME_STATS_TABLE}", f"{table_root}/{GAME_AUDIT_TABLE}"
    stored.recover(spark, stats_table)
    work = new_run_folder(spark, "merge")
    try:
        audit = stage(new_audit.select(*GAME_AUDIT_COLUMNS), f"{work}/audit")
        games = audit.filter(F.col("esports_game_id").isNotNull()).select(*key).distinct()
        ok_games = audit.filter(F.col("status") == "ok").select(*key).distinct()
        parts = [tuple(r) for r in audit.select("league_alias", "year").distinct().collect()]
        if parts:
            part_filter = F.lit(False)
            for alias, year in parts:
                part_filter = part_filter | ((F.col("league_alias") == alias) & (F.col("year") == year))
            old_audit = stored.read_game_audit(spark, audit_table, fmt).filter(part_filter)
            files = audit.select("league_alias", "year", "platform_game_id")
            replaced = games
            if drop_renamed:
                renamed = old_audit.join(files, files.columns, "left_semi").filter(F.col("esports_game_id").isNotNull())
                replaced = games.unionByName(renamed.select(*key))
            kept = stored.read_stored_game_stats(spark, stats_table, fmt).filter(part_filter).join(replaced, key, "left_anti")
            added = stored.with_map_column(new_stats).join(ok_games, key, "left_semi")
            kept_audit = old_audit.join(files, files.columns, "left_anti")
            stored.replace_build(kept.unionByName(added), kept_audit.unionByName(audit), stats_table, audit_table, parts, fmt)
    finally:
        remove_folder(spark, work)
    return stored.read_game_stats(spark, stats_table, fmt)


def remove_games(spark: SparkSession, table_root: str, files: DataFrame, fmt: str = "parquet") -> None:
    """Remove the games of the given files (league_alias, year, platform_game_id) from statistics and audit."""
    file_key, game_key = ["league_alias", "year", "platform_game_id"], ["league_alias", "year", "esports_game_id"]
    stats_table, audit_table = f"{table_root}/{GAME_STATS_TABLE}", f"{table_root}/{GAME_AUDIT_TABLE}"
    stored.recover(spark, stats_table)
    work = new_run_folder(spark, "remove")
    try:
        gone = stage(stored.read_game_audit(spark, audit_table, fmt).join(files.select(*file_key), file_key, "left_semi"), f"{work}/gone")
        parts = [tuple(r) for r in gone.select("league_alias", "year").distinct().collect()]
        if parts:
            touched = gone.select("league_alias", "year").distinct()
            audit = stored.read_game_audit(spark, audit_table, fmt).join(touched, ["league_alias", "year"], "left_semi")
            left = audit.join(gone, file_key, "left_anti")
            # A game that another file still gives stays.
            games = gone.join(left, game_key, "left_anti").select(*game_key).filter(F.col("esports_game_id").isNotNull())
            stats = stored.read_stored_game_stats(spark, stats_table, fmt).join(touched, ["league_alias", "year"], "left_semi")
            stored.replace_build(stats.join(games, game_key, "left_anti"), left, stats_table, audit_table, parts, fmt)
    finally:
        remove_folder(spark, work)


def compact_table(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = 256 * 1024 * 1024,
    fmt: str = "parquet",
) -> list[str]:
    """Rewrite each partition into few files of about `target_file_bytes`; returns the rewritten ones.

    A partition already at or below its needed file count is left untouched,
    so compacting twice changes nothing. Rows are copied unchanged; readers
    never see a mix of a partition's old and new files, though a reader that
    lists the table in the middle of the swap can miss the partition.
    """
    stored.recover(spark, table)
    needed: dict[tuple, int] = {}
    for rel in stored.list_partitions(spark, table):
        files = stored.data_files(spark, f"{table}/{rel}")
        size = sum(s for _, s in files)
        want = max(1, math.ceil(size / target_file_bytes))
        if len(files) > want:
            values = tuple(_unescape(spark, piece.split("=", 1)[1]) for piece in rel.split("/"))
            needed[values] = want
    if not needed:
        return []
    columns = stored.PARTITION_COLUMNS
    part_filter = F.lit(False)
    for values in needed:
        cond = F.lit(True)
        for col, val in zip(columns, values):
            cond = cond & (F.col(col).cast("string") == F.lit(val))
        part_filter = part_filter | cond
    rows = stored.read_stored_game_stats(spark, table, fmt).filter(part_filter)
    return stored.replace_partitions(rows, table, list(needed), columns, fmt, files_per_partition=needed)


def _unescape(spark: SparkSession, value: str) -> str:
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(value)
