"""Readers of the raw JSON lake, producing the landed-table shapes the operators take.

Layout of a lake root (files may be gzipped, as the feed publishes them)::

    {root}/{league_alias}/esports-data/{leagues,tournaments,teams,players,mapping_data}.json[.gz]
    {root}/{league_alias}/games/{year}/{platform_game_id}.json[.gz]

Each file is one JSON array. Game files are unpacked and walked element by
element, so neither the unpacked text nor the array is ever held whole; master
files are parsed with an explicit schema. File order survives as `event_pos` /
`record_pos`. Game file names contain colons (`val:<uuid>.json`), which Hadoop's checksummed
local file system rejects, so local roots are read through the raw local file
system and folders are listed with a glob filter instead of a glob path.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import TextIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spikelake.sources import schemas

_JSON_FILES = "*.json*"

PART_RECORDS = 1 << 32
"""Records of a league's second file of a kind, by path, count from here, those of the third from twice this."""

EVENT_ROWS = 5000
"""Events passed on at a time."""

_SPACE = re.compile(r"[ \t\n\r]*")


def _relative(path_col: F.Column, root: str) -> F.Column:
    """The path below the lake root (URL-decoded), as the landed tables store it."""
    decoded = F.url_decode(path_col)
    marker = root.rstrip("/").split(":", 1)[-1].rstrip("/") + "/"
    return F.substring_index(decoded, marker, -1)


def _reader(spark: SparkSession):
    return (
        spark.read.option("pathGlobFilter", _JSON_FILES)
        .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .option("fs.file.impl.disable.cache", True)
    )


@F.pandas_udf(StringType())
def _unpacked(paths: pd.Series, contents: pd.Series) -> pd.Series:
    """The text of each file; empty if it is gzipped and can't be unpacked to its end."""

    def text(path: str, content: bytes) -> str:
        try:
            return (gzip.decompress(content) if path.endswith(".gz") else content).decode("utf-8", "replace")
        except (EOFError, OSError, zlib.error):
            return ""

    return pd.Series([text(p, c) for p, c in zip(paths, contents, strict=True)], dtype=object)


def array_elements(stream: TextIO, chunk: int = 1 << 18) -> Iterator[str | None]:
    """The text of each element of the JSON array in a stream, ended by None if it isn't one whole array.

    That covers text before or after the array, any other JSON value, and a
    stream that ends early or can't be read to its end.
    """
    decode = json.JSONDecoder().raw_decode
    text, at = "", 0

    def fill(size: int) -> bool:
        nonlocal text, at
        data = stream.read(size)
        text, at = text[at:] + data, 0
        return bool(data)

    def following() -> str:
        """The next character that is not white space, or nothing at the end."""
        nonlocal at
        while True:
            at = _SPACE.match(text, at).end()
            if at < len(text) or not fill(chunk):
                return text[at : at + 1]

    def element() -> str | None:
        nonlocal at
        size = chunk
        while True:
            try:
                end = decode(text, at)[1]
            except (ValueError, RecursionError):
                end = None
            # A value that reaches the end of what was read may go on.
            if end is None or end == len(text):
                if fill(size):
                    size *= 2
                    continue
                if end is None:
                    return None
                end = len(text)
            found, at = text[at:end], end
            return found

    try:
        mark = following()
        if mark == "[":
            at += 1
            mark = following()
            while mark != "]":
                found = element()
                if found is None:
                    break
                yield found
                mark = following()
                if mark == ",":
                    at += 1
                    following()
                    mark = ""
                elif mark != "]":
                    break
            if mark == "]":
                at += 1
                if not following():
                    return
    except (EOFError, OSError, zlib.error):
        pass
    yield None


def _events(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The elements of each file in order; a file that isn't one whole array ends with an empty text."""
    columns = ["file_path", "event_pos", "event_json", "landed_us"]
    rows = []
    for part in files:
        for path, content, landed in zip(part["file_path"], part["content"], part["landed_us"], strict=True):
            raw = io.BytesIO(content)
            stream = io.TextIOWrapper(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, "utf-8", "replace", newline="")
            for position, event in enumerate(array_elements(stream)):
                rows.append((path, position, event or "", landed))
                if len(rows) == EVENT_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def _read_texts(spark: SparkSession, folders: list[str]) -> DataFrame:
    existing = [f for f in folders if _exists(spark, f)]
    if not existing:
        return spark.createDataFrame([], "value string, file_path string, landed_at timestamp")
    files = _reader(spark).format("binaryFile").load(existing)
    return files.select(
        _unpacked("path", "content").alias("value"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
    )


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside a folder."""
    if not _exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return bool(p.getFileSystem(conf).exists(p))


def read_game_files(
    spark: SparkSession, root: str, leagues: Iterable[str] | None = None, years: Iterable[int] | None = None
) -> DataFrame:
    """One row per event of each game file: file_path, event_pos, event_json, landed_at.

    A file that is not one whole JSON array, or that can't be unpacked to its
    end, gives an empty event_json after the events that could be read, so the
    build reports the game as malformed instead of silently losing it; an empty
    array gives no rows. Without `leagues` or `years`, every league or year
    folder of the lake is read.
    """
    root = root.rstrip("/")
    leagues = _subfolders(spark, root) if leagues is None else list(leagues)
    games = {a: _subfolders(spark, f"{root}/{a}/games") if years is None else list(years) for a in leagues}
    folders = [f for a, found in games.items() for y in found if _exists(spark, f := f"{root}/{a}/games/{y}")]
    if not folders:
        return spark.createDataFrame([], schemas.GAME_EVENTS)
    files = _reader(spark).format("binaryFile").load(folders)
    contents = files.select(_relative(F.col("path"), root).alias("file_path"), "content", F.unix_micros("modificationTime").alias("landed_us"))
    events = contents.mapInPandas(_events, "file_path string, event_pos long, event_json string, landed_us long")
    return events.select("file_path", "event_pos", "event_json", F.timestamp_micros("landed_us").alias("landed_at"))


def _master_texts(spark: SparkSession, root: str, leagues: Iterable[str] | None, pattern: str) -> DataFrame:
    """The texts of the master files whose names match, numbered by path within each league."""
    leagues = _subfolders(spark, root) if leagues is None else list(leagues)
    folders = [f"{root.rstrip('/')}/{a}/esports-data" for a in leagues]
    rel = _relative(F.col("file_path"), root)
    texts = _read_texts(spark, folders).select(F.split(rel, "/")[0].alias("league_alias"), rel.alias("file_path"), "value")
    texts = texts.filter(F.col("file_path").rlike(f"/esports-data/{pattern}\\.json(\\.gz)?$"))
    # Only paths are ranked; the few files of a league are then joined to their numbers.
    by_path = Window.partitionBy("league_alias").orderBy("file_path")
    parts = texts.select("league_alias", "file_path").withColumn("part", F.row_number().over(by_path) - 1)
    return texts.join(parts, ["league_alias", "file_path"])


def _records(spark: SparkSession, root: str, leagues, pattern: str, schema: str) -> DataFrame:
    return _master_texts(spark, root, leagues, pattern).select(
        "league_alias", "part", F.posexplode(F.from_json("value", f"array<{schema}>")).alias("record_pos", "r")
    ).select("league_alias", (F.col("record_pos") + F.col("part") * F.lit(PART_RECORDS)).alias("record_pos"), "r.*")


def read_game_mappings(spark: SparkSession, root: str, leagues: Iterable[str] | None = None) -> DataFrame:
    """mapping_data records in the game_mappings shape; map entries keep the file's key order."""
    raw = _records(spark, root, leagues, "mapping_data[^/]*", schemas.RAW_MAPPING)
    return raw.select(
        F.col("platformGameId").alias("platform_game_id"),
        "league_alias",
        "record_pos",
        F.col("esportsGameId").alias("esports_game_id"),
        F.col("tournamentId").alias("tournament_id"),
        F.map_entries("teamMapping").cast(schemas.GAME_MAPPINGS["team_mapping"].dataType).alias("team_mapping"),
        F.map_entries("participantMapping")
        .cast(schemas.GAME_MAPPINGS["participant_mapping"].dataType)
        .alias("participant_mapping"),
    )


def read_leagues(spark: SparkSession, root: str, leagues: Iterable[str] | None = None) -> DataFrame:
    raw = _records(spark, root, leagues, "leagues(-[0-9]+)?", schemas.RAW_LEAGUE)
    return raw.select(F.col("league_id").cast("bigint"), "league_alias", "name", "region")


def read_tournaments(spark: SparkSession, root: str, leagues: Iterable[str] | None = None) -> DataFrame:
    raw = _records(spark, root, leagues, "tournaments(-[0-9]+)?", schemas.RAW_TOURNAMENT)
    return raw.select(
        F.col("id").cast("bigint").alias("tournament_id"),
        "league_alias",
        F.col("league_id").cast("bigint"),
        "name",
        "status",
        "time_zone",
    )


def read_teams(spark: SparkSession, root: str, leagues: Iterable[str] | None = None) -> DataFrame:
    raw = _records(spark, root, leagues, "teams(-[0-9]+)?", schemas.RAW_TEAM)
    return raw.select(
        F.col("id").cast("bigint").alias("team_id"),
        "league_alias",
        "record_pos",
        F.col("home_league_id").cast("bigint"),
        "name",
        "acronym",
    )


def read_players(spark: SparkSession, root: str, leagues: Iterable[str] | None = None) -> DataFrame:
    raw = _records(spark, root, leagues, "players(-[0-9]+)?", schemas.RAW_PLAYER)
    return raw.select(
        F.col("id").cast("bigint").alias("player_id"),
        "league_alias",
        "record_pos",
        F.col("home_team_id").cast("bigint"),
        "handle",
        "first_name",
        "last_name",
        "status",
    )


def list_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON file under the root with its size and modification time (no content is read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", _JSON_FILES)
        .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .option("fs.file.impl.disable.cache", True)
        .load(root)
        .select(
            _relative(F.col("path"), root).alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


class RawLake:
    """The raw JSON lake under one root, read lazily in the landed-table shapes.

    It offers the same table names as `tables.Lake`, so the statistics and
    master-data jobs run on the lake as published, plain or gzipped, without
    a separate landing step. `years` limits which year folders of game files
    are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        leagues: Iterable[str] | None = None,
        years: Iterable[int] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.league_aliases = leagues
        self.years = years

    @property
    def game_events(self) -> DataFrame:
        return read_game_files(self.spark, self.root, self.league_aliases, self.years)

    @property
    def game_mappings(self) -> DataFrame:
        return read_game_mappings(self.spark, self.root, self.league_aliases)

    @property
    def lake_files(self) -> DataFrame:
        return list_lake_files(self.spark, self.root)

    @property
    def leagues(self) -> DataFrame:
        return read_leagues(self.spark, self.root, self.league_aliases)

    @property
    def tournaments(self) -> DataFrame:
        return read_tournaments(self.spark, self.root, self.league_aliases)

    @property
    def teams(self) -> DataFrame:
        return read_teams(self.spark, self.root, self.league_aliases)

    @property
    def players(self) -> DataFrame:
        return read_players(self.spark, self.root, self.league_aliases)
