"""Properties of the statistics build over the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sample_tables import tables
from spikelake.operators.games import STOPPING, GameBuild
from spikelake.plans import build as jobs
from spikelake.plans.staging import new_run_folder
from spikelake.sources import stored
from spikelake.sources.tables import Lake


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_copies_of_every_event_row_change_nothing(spark):
    lake = Lake(spark, tables("sf0.001"))
    events = lake.game_events
    tripled = events.unionByName(events).unionByName(events)
    once = GameBuild(events, lake.game_mappings, lake.lake_files)
    thrice = GameBuild(tripled, lake.game_mappings, lake.lake_files)
    assert _rows(once.stats) == _rows(thrice.stats)
    assert _rows(once.audit) == _rows(thrice.audit)


def test_rebuild_into_the_same_table_changes_nothing(spark):
    lake = Lake(spark, tables("sf0.001"))
    root = new_run_folder(spark, "rebuild-test")
    jobs.build_game_stats(spark, lake, root)
    first = _rows(stored.read_game_stats(spark, f"{root}/{jobs.GAME_STATS_TABLE}"))
    jobs.build_game_stats(spark, lake, root)
    assert _rows(stored.read_game_stats(spark, f"{root}/{jobs.GAME_STATS_TABLE}")) == first


def test_strict_build_stops_before_writing_on_faulty_games(spark):
    lake = Lake(spark, tables("odd"))
    root = new_run_folder(spark, "strict-test")
    audit = GameBuild(lake.game_events, lake.game_mappings, lake.lake_files).audit
    stopping = audit.filter(F.col("status").isin(*STOPPING)).count()
    if stopping:
        with pytest.raises(jobs.BuildStopped):
            jobs.build_game_stats(spark, lake, root, on_error="fail")
        assert not stored.exists(spark, f"{root}/{jobs.GAME_STATS_TABLE}")
    else:
        outcome = jobs.build_game_stats(spark, lake, root, on_error="fail")
        assert stored.exists(spark, outcome.stats_table)
