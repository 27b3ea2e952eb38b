"""Readers of the raw JSON lake, on a small lake folder written here (made-up records)."""

from __future__ import annotations

import gzip
import io
import json
import os
import tempfile

import pytest

from spikelake.sources import lake_json


def _write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if rel.endswith(".gz"):
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


@pytest.fixture(scope="module")
def lake_root():
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    events = [{"metadata": {"sequenceNumber": i}, "roundStarted": {"roundNumber": i}} for i in range(3)]
    _write(root, "vct-challengers/games/2024/val:g1.json", json.dumps(events))
    _write(root, "game-changers/games/2024/val:g2.json.gz", json.dumps(events[:2]))
    _write(root, "vct-challengers/games/2024/val:cut.json", json.dumps(events)[:40])
    _write(root, "vct-challengers/games/2023/val:old.json", json.dumps(events))
    mapping = {
        "platformGameId": "val:g1", "esportsGameId": "11", "tournamentId": "21",
        "teamMapping": {"18": "100", "17": "101"},
        "participantMapping": {"2": "1002", "1": "1001"},
    }
    _write(root, "vct-challengers/esports-data/mapping_data.json", json.dumps([mapping, mapping]))
    _write(root, "vct-challengers/esports-data/leagues.json",
           json.dumps([{"league_id": "5", "name": "Challengers NA", "region": "NA"}]))
    _write(root, "vct-challengers/esports-data/teams.json",
           json.dumps([{"id": 100, "home_league_id": "5", "name": "Alpha", "acronym": "ALP"},
                       {"id": "101", "home_league_id": 5, "name": "Beta", "acronym": "BET"}]))
    _write(root, "vct-challengers/esports-data/players.json.gz",
           json.dumps([{"id": "1001", "home_team_id": "100", "handle": "one", "first_name": "A",
                        "last_name": "B", "status": "active"}]))
    return root


def test_game_files_keep_file_order_and_flag_broken_files(spark, lake_root):
    rows = lake_json.read_game_files(spark, lake_root).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, []).append(r)
    assert set(by_file) == {
        "vct-challengers/games/2024/val:g1.json",
        "game-changers/games/2024/val:g2.json.gz",
        "vct-challengers/games/2024/val:cut.json",
        "vct-challengers/games/2023/val:old.json",
    }
    g1 = sorted(by_file["vct-challengers/games/2024/val:g1.json"], key=lambda r: r.event_pos)
    assert [json.loads(r.event_json)["metadata"]["sequenceNumber"] for r in g1] == [0, 1, 2]
    assert [r.event_pos for r in g1] == [0, 1, 2]
    assert len(by_file["game-changers/games/2024/val:g2.json.gz"]) == 2
    cut = by_file["vct-challengers/games/2024/val:cut.json"]
    assert len(cut) == 1 and cut[0].event_pos == 0
    assert all(r.landed_at is not None for r in rows)
    years = lake_json.read_game_files(spark, lake_root, years=[2023]).collect()
    assert {r.file_path for r in years} == {"vct-challengers/games/2023/val:old.json"}


def test_mappings_keep_record_order_and_key_order(spark, lake_root):
    rows = sorted(lake_json.read_game_mappings(spark, lake_root).collect(), key=lambda r: r.record_pos)
    assert [r.record_pos for r in rows] == [0, 1]
    first = rows[0]
    assert (first.platform_game_id, first.league_alias, first.esports_game_id) == ("val:g1", "vct-challengers", "11")
    assert [(e.key, e.value) for e in first.team_mapping] == [("18", "100"), ("17", "101")]
    assert [(e.key, e.value) for e in first.participant_mapping] == [("2", "1002"), ("1", "1001")]


def test_master_records_accept_quoted_and_bare_ids(spark, lake_root):
    leagues = lake_json.read_leagues(spark, lake_root).collect()
    assert [(r.league_id, r.league_alias, r.region) for r in leagues] == [(5, "vct-challengers", "NA")]
    teams = sorted(lake_json.read_teams(spark, lake_root).collect(), key=lambda r: r.record_pos)
    assert [(r.team_id, r.home_league_id, r.record_pos) for r in teams] == [(100, 5, 0), (101, 5, 1)]
    players = lake_json.read_players(spark, lake_root).collect()
    assert [(r.player_id, r.home_team_id, r.handle) for r in players] == [(1001, 100, "one")]


def test_lake_listing_names_every_json_file_with_its_size(spark, lake_root):
    listing = {r.file_path: r for r in lake_json.list_lake_files(spark, lake_root).collect()}
    assert "vct-challengers/games/2024/val:g1.json" in listing
    assert "vct-challengers/esports-data/players.json.gz" in listing
    assert len(listing) == 8
    g1 = listing["vct-challengers/games/2024/val:g1.json"]
    assert g1.size_bytes == os.path.getsize(os.path.join(lake_root, "vct-challengers/games/2024/val:g1.json"))


@pytest.mark.parametrize("chunk", [1, 7, 1000])
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('[{"a": "]"}, {"b": [1, {}]}\n,3]', ['{"a": "]"}', '{"b": [1, {}]}', "3"]),
        (' \n[ ]\t', []),
        ("[12345]", ["12345"]),
        ('[{"a": 1}] junk', ['{"a": 1}', None]),
        ('[{"a": 1}][]', ['{"a": 1}', None]),
        ('{"a": 1}', [None]),
        ('[{"a": 1}, {"b": ', ['{"a": 1}', None]),
        ('[{"a": 1}', ['{"a": 1}', None]),
        ('[{"a": 1},]', ['{"a": 1}', None]),
        ('[{"a": 1} {"b": 2}]', ['{"a": 1}', None]),
        ("", [None]),
    ],
)
def test_arrays_are_read_element_by_element_to_their_end(text, expected, chunk):
    assert list(lake_json.array_elements(io.StringIO(text), chunk)) == expected


def test_faulty_files_end_with_an_empty_event(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    event = '{"metadata": {}, "roundStarted": {}}'
    _write(root, "vct-challengers/games/2024/val:junk.json", f"[{event}] junk")
    _write(root, "vct-challengers/games/2024/val:object.json", event)
    _write(root, "vct-challengers/games/2024/val:empty.json", "[]")
    packed = gzip.compress(f"[{event}]".encode())
    with open(f"{root}/vct-challengers/games/2024/val:cut.json.gz", "wb") as f:
        f.write(packed[:-6])  # the text is whole, its checksum is not
    rows = sorted((r.file_path.rsplit(":")[1], r.event_pos, r.event_json) for r in lake_json.read_game_files(spark, root).collect())
    faults = [(name, pos) for name, pos, text in rows if not text]
    assert [name for name, _ in faults] == ["cut.json.gz", "junk.json", "object.json"]
    assert ("junk.json", 0, event) in rows and "empty.json" not in {r[0] for r in rows}
    files = lake_json.read_game_files(spark, root)
    assert files._jdf.queryExecution().executedPlan().toString().count("Scan binaryFile") == 1


def test_mapping_files_are_ordered_by_path(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    for name in ("mapping_data", "mapping_data_2", "mapping_data-10", "mapping_data-2"):
        _write(root, f"vct-challengers/esports-data/{name}.json", json.dumps([{"platformGameId": f"{name} {i}"} for i in range(2)]))
    rows = sorted(lake_json.read_game_mappings(spark, root).collect(), key=lambda r: r.record_pos)
    expected = [f"{name} {i}" for name in ("mapping_data-10", "mapping_data-2", "mapping_data", "mapping_data_2") for i in range(2)]
    assert [r.platform_game_id for r in rows] == expected


def _write_lake_from_tables(root: str, source: str) -> None:
    """Write the sample tables back out as a raw lake: one JSON array per game and master file."""
    import pyarrow.parquet as pq

    events = pq.read_table(f"{source}/game_events.parquet").to_pandas()
    events = events.drop_duplicates(["file_path", "event_pos"]).sort_values(["file_path", "event_pos"])
    for path, rows in events.groupby("file_path"):
        _write(root, path, "[" + ",".join(rows["event_json"]) + "]")
    mappings = pq.read_table(f"{source}/game_mappings.parquet").to_pandas().sort_values("record_pos")

    def as_object(entries):
        return None if entries is None else {e["key"]: e["value"] for e in entries}

    for alias, rows in mappings.groupby("league_alias"):
        records = [
            {
                "platformGameId": r.platform_game_id,
                "esportsGameId": r.esports_game_id,
                "tournamentId": r.tournament_id,
                "teamMapping": as_object(r.team_mapping),
                "participantMapping": as_object(r.participant_mapping),
            }
            for r in rows.itertuples()
        ]
        _write(root, f"{alias}/esports-data/mapping_data.json", json.dumps(records))


def test_build_over_the_raw_lake_equals_the_build_over_landed_tables(spark):
    from sample_tables import tables
    from spikelake.operators.games import GameBuild
    from spikelake.sources.tables import Lake

    source = tables("sf0.001")
    root = tempfile.mkdtemp(prefix="raw-lake-", dir="/tmp")
    _write_lake_from_tables(root, source)
    landed = Lake(spark, source)
    raw = lake_json.RawLake(spark, root)
    expected = GameBuild(landed.game_events, landed.game_mappings, landed.lake_files).stats
    got = GameBuild(raw.game_events, raw.game_mappings, raw.lake_files).stats
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted(tuple(r) for r in expected.collect())
    assert rows
