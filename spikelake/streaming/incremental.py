"""Incremental statistics build over a stream of landed game-event rows.

Event rows arrive as files in a landing folder, oldest first (all rows of a
game file share one landing time). Each micro-batch

1. parses its rows and adds their facts to a store under the output folder,
   which has one folder for every batch id, so a replayed batch overwrites its
   own part instead of appending twice;
2. rebuilds exactly the game files the batch touched, from all their facts
   seen so far (rows that arrive twice count once), against the mapping and
   file-listing tables as they are at that step. It opens only the folders of
   batches that delivered one of these files, whatever else was stored before;
3. merges the result game by game into the statistics table and its audit,
   rewriting only the league-year partitions that changed.

Each run first compares the expected games (mapping record and landed file)
with those that the run before it saw, and rebuilds the ones that are new or
changed from their stored facts. A mapping or listing that arrives after its
game file, or is corrected later, therefore takes effect at the next run.

Progress is kept in the stream's checkpoint, so a stopped job resumes where
it left off, and since steps 1 and 3 are idempotent, a batch that is
replayed after a crash changes nothing. After the whole input has been
consumed, the table holds what one batch build over the same rows gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake import EXPECTED_SUMMARY_ROWS
from spikelake.operators.events import event_facts
from spikelake.operators.games import FILE_KEY, GameBuild
from spikelake.plans import build as jobs
from spikelake.plans.staging import new_run_folder, remove_folder, stage
from spikelake.sources import schemas, stored

FACTS_TABLE = "_event_facts"
LANDED_FILES_TABLE = "_landed_files"
EXPECTED_GAMES_TABLE = "_expected_games"


class IncrementalBuild:
    """Keeps the statistics table under `table_root` current; the parameters are those of a batch build."""

    def __init__(
        self,
        spark: SparkSession,
        table_root: str,
        read_mappings: Callable[[], DataFrame],
        read_lake_files: Callable[[], DataFrame],
        leagues: Iterable[str] | None = None,
        years: Iterable[int] | None = None,
        expected_rows: int = EXPECTED_SUMMARY_ROWS,
    ):
        self.spark = spark
        self.table_root = table_root
        self.facts_table = f"{table_root}/{FACTS_TABLE}"
        self.landed_table = f"{table_root}/{LANDED_FILES_TABLE}"
        self.read_mappings = read_mappings
        self.read_lake_files = read_lake_files
        self.scope = (None if leagues is None else list(leagues), None if years is None else list(years), expected_rows)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: stores the facts, then rebuilds the files they belong to."""
        if batch.isEmpty():
            return
        # Few files, each with whole games, but more than one task for a very large game.
        facts = event_facts(batch).hint("rebalance", "file_path")
        facts.write.mode("overwrite").parquet(f"{self.facts_table}/batch_id={batch_id}")
        landed = f"{self.landed_table}/batch_id={batch_id}"
        batch.select("file_path").distinct().write.mode("overwrite").parquet(landed)
        files = self.spark.read.parquet(landed)
        self.rebuild(files, self.stored_facts(files))

    def stored_facts(self, files: DataFrame) -> DataFrame:
        """The facts of every batch that delivered one of the files (column file_path), other files of these batches included."""
        landed = self.spark.read.parquet(self.landed_table).join(files, "file_path", "left_semi")
        folders = [f"{self.facts_table}/batch_id={r[0]}" for r in landed.select("batch_id").distinct().collect()]
        return self.spark.read.parquet(*folders)

    def rebuild(self, files: DataFrame, facts: DataFrame) -> None:
        """Rebuilds the games of the given files (column file_path) from their facts."""
        work = new_run_folder(self.spark, "incremental-build")
        try:
            files = stage(files, f"{work}/files")
            own = facts.join(files, "file_path", "left_semi")
            build = jobs.staged_build(self.spark, None, self.read_mappings(), self.read_lake_files(), work, *self.scope, facts=own)
            audit = build.audit_full.join(files, "file_path", "left_semi").select(*schemas.GAME_AUDIT_COLUMNS)
            jobs.merge_game_stats(self.spark, self.table_root, build.stats_with_maps, audit, drop_renamed=True)
        finally:
            remove_folder(self.spark, work)

    def rebuild_remapped(self) -> None:
        """Rebuilds stored files whose mapping record or listing is new or changed since the last run.

        Games whose mapping record is gone lose their rows.
        """
        work = new_run_folder(self.spark, "expected-games")
        table = f"{self.table_root}/{EXPECTED_GAMES_TABLE}"
        try:
            no_events = self.spark.createDataFrame([], schemas.GAME_EVENTS)
            games = GameBuild(no_events, self.read_mappings(), self.read_lake_files(), *self.scope).games
            content = F.md5(F.to_json(F.struct(*[c for c in games.columns if c != "record_pos"])))
            games = stage(games.select(*FILE_KEY, "file_path", content.alias("content")), f"{work}/games")
            if stored.exists(self.spark, self.landed_table):
                changed = games.filter(F.col("file_path").isNotNull())
                if stored.exists(self.spark, table):
                    before = self.spark.read.parquet(table)
                    changed = changed.join(before, [*FILE_KEY, "content"], "left_anti")
                    jobs.remove_games(self.spark, self.table_root, before.join(games, [*FILE_KEY], "left_anti"))
                landed = self.spark.read.parquet(self.landed_table).select("file_path").distinct()
                files = landed.join(changed, "file_path", "left_semi")
                if not files.isEmpty():
                    self.rebuild(files, self.stored_facts(files))
            # only now: a run that fails before this line finds the same changes again
            games.write.mode("overwrite").parquet(table)
        finally:
            remove_folder(self.spark, work)


def run_incremental_build(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    read_mappings: Callable[[], DataFrame],
    read_lake_files: Callable[[], DataFrame],
    leagues: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    expected_rows: int = EXPECTED_SUMMARY_ROWS,
    files_per_batch: int = 8,
) -> None:
    """Consume every file now in `landing` (oldest first), then stop; call again to resume.

    Games whose mapping or listing changed since the last call are rebuilt first.
    """
    build = IncrementalBuild(spark, table_root, read_mappings, read_lake_files, leagues, years, expected_rows)
    build.rebuild_remapped()
    stream = (
        spark.readStream.schema(schemas.GAME_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(build.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_incremental_stats(spark: SparkSession, table_root: str) -> DataFrame:
    return stored.read_game_stats(spark, f"{table_root}/{jobs.GAME_STATS_TABLE}")
