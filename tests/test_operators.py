"""Operators without an SQL statement, checked on small rows built here against brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import Row

from spikelake.operators import analytics
from spikelake.operators import events as ev
from spikelake.plans import build as jobs
from spikelake.plans.staging import new_run_folder
from spikelake.sources import schemas, stored

STATS_SCHEMA = schemas.GAME_STATS


def _stats(spark, rows):
    return spark.createDataFrame(rows, STATS_SCHEMA)


def _row(game, player, mode, dealt, taken, kills, year=2024, league="vct-challengers", team=1, tournament=9):
    return (tournament, game, team, mode, player, dealt, taken, kills, year, league)


# ------------------------------------------------------------ decoded events


def test_decoded_events_keeps_named_events_and_drops_noise(spark):
    stamp = datetime(2024, 1, 1)
    path = "game-changers/games/2024/val:abc.json"
    gz_path = "vct-challengers/games/2023/val:def.json.gz"
    meta = {"sequenceNumber": 7, "wallTime": "t"}
    rows = [
        (path, 0, json.dumps({"platformGameId": "val:abc", "metadata": meta, "roundStarted": {"roundNumber": 1}}), stamp),
        (path, 1, json.dumps({"metadata": meta, "snapshot": {}}), stamp),
        (path, 2, json.dumps({"metadata": meta, "observerTarget": {}}), stamp),
        (path, 3, json.dumps({"platformGameId": "val:abc", "metadata": {"wallTime": "u"}}), stamp),
        (path, 4, "{not json", stamp),
        (path, 5, json.dumps({"metadata": {"wallTime": "v"}, "someNewEvent": {"x": [1, 2]}, "later": 1}), stamp),
        (path, 5, json.dumps({"metadata": {"wallTime": "v"}, "someNewEvent": {"x": [1, 2]}, "later": 1}), stamp),
        (gz_path, 0, json.dumps({"damageEvent": {"damageDealt": 12.5}, "metadata": meta}), stamp),
    ]
    raw = spark.createDataFrame(rows, schemas.GAME_EVENTS)
    got = {(r.file_path, r.event_pos): r for r in ev.decoded_events(raw).collect()}
    assert set(got) == {(path, 0), (path, 5), (gz_path, 0)}
    first = got[(path, 0)]
    assert (first.league_alias, first.year, first.platform_game_id) == ("game-changers", 2024, "val:abc")
    assert (first.name, first.seq_num) == ("roundStarted", 7)
    assert json.loads(first.payload) == {"roundNumber": 1}
    assert json.loads(first.metadata) == meta
    unknown = got[(path, 5)]
    assert unknown.name == "someNewEvent" and unknown.seq_num is None
    assert json.loads(unknown.payload) == {"x": [1, 2]}
    gz = got[(gz_path, 0)]
    assert (gz.league_alias, gz.year, gz.platform_game_id, gz.name) == ("vct-challengers", 2023, "val:def", "damageEvent")


# ---------------------------------------------------------------- analytics


def test_stat_trend_annotation_matches_running_mean(spark):
    dealt = [100, 200, 150, 400, 90]
    rows = [_row(g, 7, "A", d, 0, 1) for g, d in enumerate(dealt, start=1)]
    rows += [_row(3, 8, "D", 55, 1, 0)]
    out = analytics.stat_trend_annotation(_stats(spark, rows), window=2, tolerance=0.1)
    got = {r.esports_game_id: r for r in out.filter("player_id = 7").collect()}
    for i, d in enumerate(dealt):
        prev = dealt[max(0, i - 2):i]
        row = got[i + 1]
        assert row.game_index == i + 1
        if not prev:
            assert row.trend == "new" and row.recent_avg is None
            continue
        avg = sum(prev) / len(prev)
        assert math.isclose(row.recent_avg, round(avg, 2))
        expect = "up" if d > avg * 1.1 else "down" if d < avg * 0.9 else "steady"
        assert row.trend == expect
    lone = out.filter("player_id = 8").collect()
    assert len(lone) == 1 and lone[0].trend == "new"


def test_leadership_ranking_damps_short_records_and_ignores_undecided_rounds(spark):
    pistol = [
        ("L", 1, True, 2, 300), ("L", 1, True, 1, 100),
        ("L", 2, True, 3, 200),
        ("L", 3, False, 5, 500), ("L", 3, None, 0, 0),
        ("L", 4, True, 0, 10), ("L", 4, True, 4, 10),
        ("M", 5, False, 1, 1),
    ]
    df = spark.createDataFrame(pistol, "league_alias string, player_id long, round_won boolean, players_killed long, damage_dealt long")
    got = {(r.league_alias, r.player_id): r for r in analytics.leadership_ranking(df).collect()}
    stats = defaultdict(lambda: [0, 0, 0])
    for league, pid, won, kills, _ in pistol:
        s = stats[(league, pid)]
        s[0] += won is not None
        s[1] += 1 if won else 0
        s[2] += kills
    for league in ("L", "M"):
        keys = sorted((k for k in stats if k[0] == league),
                      key=lambda k: (-(stats[k][1] + 5) / (stats[k][0] + 10), -stats[k][0], -stats[k][2], k[1]))
        assert [got[k].leadership_rank for k in keys] == list(range(1, len(keys) + 1))
    assert got[("L", 3)].win_rate == 0 and got[("L", 3)].pistol_rounds == 2


def test_replacement_candidates_match_brute_force_distance(spark):
    mode = "A"
    profile = {1: (100, 50, 2), 2: (110, 40, 2), 3: (300, 10, 5), 4: (90, 60, 1), 5: (105, 52, 2)}
    rows = []
    for pid, (d, t, k) in profile.items():
        rows.append(_row(10, pid, mode, d, t, k))
        rows.append(_row(11, pid, mode, d, t, k))
        rows.append(_row(10, pid, "D", 999, 999, 9))
    rows.append(_row(12, 6, mode, 100, 50, 2, league="game-changers"))
    out = analytics.replacement_candidates(_stats(spark, rows), 1, "vct-challengers", "attacking team", n=3).collect()
    cols = list(zip(*profile.values()))
    sds = [math.sqrt(sum((v - sum(c) / len(c)) ** 2 for v in c) / len(c)) for c in cols]
    target = profile[1]
    dist = {
        pid: round(math.sqrt(sum(((p - t) / s) ** 2 for p, t, s in zip(prof, target, sds))), 4)
        for pid, prof in profile.items() if pid != 1
    }
    expect = sorted(dist, key=lambda p: (dist[p], p))[:3]
    assert [r.player_id for r in sorted(out, key=lambda r: r.candidate_rank)] == expect
    assert all(math.isclose(r.distance, dist[r.player_id]) for r in out)
    assert {r.replaced_player_id for r in out} == {1} and {r.team_role for r in out} == {"attacking team"}


# ------------------------------------------------------------------ scouting


# -------------------------------------------------------------------- merge


def test_merge_replaces_rebuilt_games_only_and_is_idempotent(spark):
    root = new_run_folder(spark, "merge-test")
    old = [
        _row(1, 1, "A", 10, 1, 0), _row(1, 1, "A", 10, 1, 0),
        _row(2, 2, "A", 20, 2, 1), _row(3, 3, "A", 30, 3, 1),
        _row(4, 4, "A", 40, 4, 1, year=2023),
    ]
    partitions = [("vct-challengers", 2024), ("vct-challengers", 2023)]
    stored.write_game_stats(_stats(spark, old), f"{root}/{jobs.GAME_STATS_TABLE}", partitions)
    audit_schema = schemas.GAME_AUDIT
    stored.write_game_audit(spark.createDataFrame([], audit_schema), f"{root}/{jobs.GAME_AUDIT_TABLE}", partitions)
    new_stats = _stats(spark, [_row(2, 9, "D", 99, 9, 3), _row(5, 5, "A", 50, 5, 2)])
    new_audit = spark.createDataFrame(
        [
            ("vct-challengers", 2024, "val:2", 2, "ok", 10, 1, 1),
            ("vct-challengers", 2024, "val:3", 3, "incomplete", 10, 1, 1),
            ("vct-challengers", 2024, "val:5", 5, "ok", 10, 1, 1),
            ("vct-challengers", 2024, "val:x", None, "malformed_mapping", 0, 0, 0),
        ],
        audit_schema,
    )

    def table():
        return sorted(tuple(r) for r in stored.read_game_stats(spark, f"{root}/{jobs.GAME_STATS_TABLE}").collect())

    once = sorted(tuple(r) for r in jobs.merge_game_stats(spark, root, new_stats, new_audit).collect())
    expect = sorted(
        [tuple(old[0]), tuple(old[1]), tuple(old[4]),
         _row(2, 9, "D", 99, 9, 3), _row(5, 5, "A", 50, 5, 2)]
    )
    assert once == expect
    jobs.merge_game_stats(spark, root, new_stats, new_audit)
    assert table() == expect
    audit = stored.read_game_audit(spark, f"{root}/{jobs.GAME_AUDIT_TABLE}").collect()
    assert sorted(r.platform_game_id for r in audit) == ["val:2", "val:3", "val:5", "val:x"]
