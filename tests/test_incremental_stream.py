"""The streaming statistics build, fed in two landings with a restart, equals the batch build."""

from __future__ import annotations

from pyspark.sql import functions as F

from sample_tables import tables
from spikelake.operators import games_sql
from spikelake.plans.staging import new_run_folder
from spikelake.sources.tables import Lake
from spikelake.streaming.incremental import IncrementalBuild, read_incremental_stats, run_incremental_build
from spikelake.testing.compare import diff, duckdb_rows, spark_rows


def _land(events, landing, files):
    events.join(files, "file_path", "left_semi").repartition(6, "file_path").write.mode("append").parquet(landing)


def test_stream_with_restart_and_redelivery_equals_batch_build(spark):
    root = tables("sf0.001")
    lake = Lake(spark, root)
    run = new_run_folder(spark, "stream-test")
    landing, out, checkpoint = f"{run}/landing", f"{run}/tables", f"{run}/checkpoint"
    events = lake.game_events
    files = events.groupBy("file_path").agg(F.min(F.unix_micros("landed_at")).alias("t"))
    cut = files.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY t) AS m").first()["m"]
    early, late = files.filter(F.col("t") <= cut), files.filter(F.col("t") > cut)
    assert early.count() > 0 and late.count() > 0

    def run_stream():
        run_incremental_build(spark, landing, out, checkpoint, lambda: lake.game_mappings, lambda: lake.lake_files,
                              files_per_batch=2)

    _land(events, landing, early.select("file_path"))
    run_stream()
    _land(events, landing, late.select("file_path"))
    _land(events, landing, early.orderBy("t", "file_path").limit(1).select("file_path"))
    run_stream()
    expected = duckdb_rows(root, games_sql.GAME_STATS_SQL)
    assert diff(spark_rows(read_incremental_stats(spark, out)), expected) == ""
    run_stream()
    assert diff(spark_rows(read_incremental_stats(spark, out)), expected) == ""


def test_mappings_that_arrive_or_change_after_their_games_take_effect(spark):
    root = tables("sf0.001")
    lake = Lake(spark, root)
    run = new_run_folder(spark, "late-mappings")
    landing, out, checkpoint = f"{run}/landing", f"{run}/tables", f"{run}/checkpoint"
    lake.game_events.write.parquet(landing)
    # made-up first version of the records: one league has none yet, the others name other games than in the end
    early = lake.game_mappings.filter("league_alias != 'vct-international'")
    early = early.withColumn("esports_game_id", F.regexp_replace("esports_game_id", r"^\s*1", "2"))
    expected = duckdb_rows(root, games_sql.GAME_STATS_SQL)
    for mappings in (early, lake.game_mappings):
        before = read_incremental_stats(spark, out).count()
        run_incremental_build(spark, landing, out, checkpoint, lambda m=mappings: m, lambda: lake.lake_files)
    assert before > 0
    assert diff(spark_rows(read_incremental_stats(spark, out)), expected) == ""


def test_games_whose_mapping_is_withdrawn_lose_their_rows(spark):
    lake = Lake(spark, tables("sf0.001"))
    run = new_run_folder(spark, "withdrawn-mappings")
    lake.game_events.write.parquet(f"{run}/landing")
    withdrawn = read_incremental_stats(spark, f"{run}/tables")  # nothing is stored yet
    for mappings in (lake.game_mappings, lake.game_mappings.filter("league_alias != 'vct-international'")):
        before = withdrawn.collect()
        run_incremental_build(spark, f"{run}/landing", f"{run}/tables", f"{run}/checkpoint", lambda m=mappings: m, lambda: lake.lake_files)
        withdrawn = read_incremental_stats(spark, f"{run}/tables")
    left = sorted(map(tuple, withdrawn.collect()))
    assert left == sorted(tuple(r) for r in before if r.league_alias != "vct-international")
    assert 0 < len(left) < len(before)


def test_a_batch_opens_the_facts_of_its_own_games_only(spark):
    lake = Lake(spark, tables("sf0.001"))
    build = IncrementalBuild(spark, new_run_folder(spark, "own-games"), lambda: lake.game_mappings, lambda: lake.lake_files)
    paths = [r.file_path for r in lake.game_events.select("file_path").distinct().orderBy("file_path").limit(4).collect()]
    opened = []
    # the last batch delivers the second one's game again
    for batch_id, path in enumerate([*paths, paths[1]]):
        batch = lake.game_events.where(F.col("file_path") == path)
        build.process(batch, batch_id)
        build.process(batch, batch_id)  # a replay replaces what it stored
        facts = build.stored_facts(batch.select("file_path"))
        assert {r.file_path for r in facts.select("file_path").distinct().collect()} == {path}
        opened.append((len(facts.inputFiles()), facts.count()))
    assert opened[4][1] == 2 * opened[1][1]
    assert max(files for files, _ in opened[:4]) <= 2


def test_folders_of_the_store_grow_with_batches_not_with_games(spark):
    lake = Lake(spark, tables("sf0.001"))
    build = IncrementalBuild(spark, new_run_folder(spark, "few-folders"), lambda: lake.game_mappings, lambda: lake.lake_files)
    assert lake.game_events.select("file_path").distinct().count() > 2
    build.process(lake.game_events, 0)
    files = build.stored_facts(lake.game_events.select("file_path")).inputFiles()
    assert len({f.rsplit("/", 1)[0] for f in files}) == 1
