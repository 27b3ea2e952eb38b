"""Replacing partitions when a move fails or the process dies between two moves."""

from __future__ import annotations

import pytest

from spikelake.plans import build as jobs
from spikelake.plans.staging import new_run_folder
from spikelake.sources import schemas, stored

LEAGUE = "vct-challengers"
PARTITIONS = [(LEAGUE, 2022), (LEAGUE, 2023), (LEAGUE, 2024)]


class Killed(BaseException):
    """Stands for the end of the process: no handler of the library runs."""


def stats(spark, games, map_name=None):
    rows = [(1, game, 1, "A", 1, 10, 1, 0, year, LEAGUE, map_name) for year, game in games]
    return spark.createDataFrame(rows, schemas.STORED_GAME_STATS)


def audit(spark, games):
    return spark.createDataFrame([(LEAGUE, year, f"val:{game}", game, "ok", 1, 1, 1) for year, game in games], schemas.GAME_AUDIT)


def content(spark, root):
    games = stored.read_game_stats(spark, f"{root}/{jobs.GAME_STATS_TABLE}").select("year", "esports_game_id").collect()
    files = stored.read_game_audit(spark, f"{root}/{jobs.GAME_AUDIT_TABLE}").select("year", "esports_game_id").collect()
    return sorted(map(tuple, games)), sorted(map(tuple, files))


def replace(spark, root, games):
    tables = (f"{root}/{t}" for t in (jobs.GAME_STATS_TABLE, jobs.GAME_AUDIT_TABLE))
    return stored.replace_build(stats(spark, games), audit(spark, games), *tables, PARTITIONS)


def break_move(monkeypatch, number, error):
    """The given move of folders fails; the record of the swap is moved first."""
    made, move = [], stored._move

    def counted(fs, source, target):
        made.append(target)
        if len(made) == number:
            raise error
        move(fs, source, target)

    monkeypatch.setattr(stored, "_move", counted)
    return made


OLD, NEW = [(2022, 1), (2023, 2)], [(2023, 3), (2024, 4)]  # one partition goes, one changes, one is new


@pytest.mark.parametrize("number", range(2, 10))
def test_a_dead_process_loses_nothing(spark, monkeypatch, number):
    root = new_run_folder(spark, "swap-test")
    replace(spark, root, OLD)
    with monkeypatch.context() as patched:
        made = break_move(patched, number, Killed())
        if number <= 9:
            with pytest.raises(Killed):
                replace(spark, root, NEW)
        assert len(made) == number
    assert stored.recover(spark, f"{root}/{jobs.GAME_STATS_TABLE}")
    assert content(spark, root) == (NEW, NEW)
    assert not stored.recover(spark, f"{root}/{jobs.GAME_STATS_TABLE}")


@pytest.mark.parametrize("number", [1, 3, 6, 8])
def test_a_failed_move_undoes_those_before_it(spark, monkeypatch, number):
    root = new_run_folder(spark, "swap-test")
    replace(spark, root, OLD)
    with monkeypatch.context() as patched:
        break_move(patched, number, OSError("made up for the test"))
        with pytest.raises(OSError, match="made up"):
            replace(spark, root, NEW)
    assert content(spark, root) == (OLD, OLD)
    replace(spark, root, NEW)
    assert content(spark, root) == (NEW, NEW)


def test_merge_keeps_games_that_the_new_build_does_not_name(spark):
    root = new_run_folder(spark, "merge-test")
    replace(spark, root, [(2024, 5), (2024, 6)])
    moved = spark.createDataFrame([(LEAGUE, 2024, "val:5", 7, "ok", 1, 1, 1)], schemas.GAME_AUDIT)  # the file of game 5 is game 7 now
    jobs.merge_game_stats(spark, root, stats(spark, [(2024, 7)]), moved)
    assert content(spark, root)[0] == [(2024, 5), (2024, 6), (2024, 7)]
    replace(spark, root, [(2024, 5), (2024, 6)])
    jobs.merge_game_stats(spark, root, stats(spark, [(2024, 7)]), moved, drop_renamed=True)
    assert content(spark, root)[0] == [(2024, 6), (2024, 7)]


def test_merge_that_fails_at_the_audit_changes_no_statistics(spark, monkeypatch):
    root = new_run_folder(spark, "merge-test")
    replace(spark, root, OLD)
    stage = stored.stage_partitions

    def failing(df, table, *args, **kwargs):
        if table.endswith(jobs.GAME_AUDIT_TABLE):
            raise OSError("made up for the test")
        return stage(df, table, *args, **kwargs)

    monkeypatch.setattr(stored, "stage_partitions", failing)
    with pytest.raises(OSError, match="made up"):
        jobs.merge_game_stats(spark, root, stats(spark, NEW), audit(spark, NEW))
    assert content(spark, root) == (OLD, OLD)


def test_partitions_written_before_maps_were_stored_stay_readable(spark):
    table = f"{new_run_folder(spark, 'maps-test')}/{jobs.GAME_STATS_TABLE}"
    stats(spark, [(2023, 1)]).drop("map_name").write.partitionBy("league_alias", "year").parquet(table)
    stored.write_game_stats(stats(spark, [(2024, 2)], "Ascent"), table, [(LEAGUE, 2024)])
    jobs.compact_table(spark, table)
    rows = stored.read_stored_game_stats(spark, table).select("esports_game_id", "map_name").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, "Ascent")]
    assert stored.read_game_stats(spark, table).columns == schemas.GAME_STATS_COLUMNS
