"""Stored tables: the game statistics, its audit and the player-region table.

Statistics and audit are partitioned by league_alias and year. Writers never
overwrite a table in place: new partition contents are written to a hidden
staging folder inside the table (Spark ignores names starting with '_'). When
all of it is there, the moves that put it in place are written down beside the
tables and then made. A move that fails undoes those before it; a process that
dies half way leaves the record, by which the next writer finishes the swap. So a
table, and the statistics together with their audit, change as a whole or not at
all. There is one writer at a time. Between the two moves of a partition a reader
that lists the table finds the partition missing; it never finds a mix of old and
new files.
Partitions whose new content is empty are removed, which a plain dynamic
partition overwrite would leave behind.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake.sources import schemas

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("league_alias", "year")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _escape(spark: SparkSession, value) -> str:
    return _jvm(spark).org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(str(value))


def partition_folder(spark: SparkSession, values: Sequence, columns: Sequence[str] = PARTITION_COLUMNS) -> str:
    """Relative folder of one partition, escaped the way Spark's writer names it."""
    return "/".join(f"{c}={_escape(spark, v)}" for c, v in zip(columns, values))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_partitions(spark: SparkSession, table: str, columns: Sequence[str] = PARTITION_COLUMNS) -> list[str]:
    """Relative folders of the table's partitions (names starting with '_' or '.' are skipped)."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = [""]
    for _ in columns:
        nxt = []
        for rel in found:
            base = _jvm(spark).org.apache.hadoop.fs.Path(f"{table}/{rel}" if rel else table)
            for st in fs.listStatus(base):
                name = st.getPath().getName()
                if st.isDirectory() and not name.startswith(("_", ".")) and "=" in name:
                    nxt.append(f"{rel}/{name}" if rel else name)
        found = nxt
    return sorted(found)


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(name, size) of the visible data files directly inside a folder."""
    fs, p = _fs(spark, folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((name, int(st.getLen())))
    return out


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


# ------------------------------------------------------- replacing partitions


@dataclass(frozen=True)
class Staged:
    """New contents of some partitions of a table, written but not yet in place."""

    table: str
    run: str
    partitions: list[str]

    @property
    def staging(self) -> str:
        return f"{self.table}/_staging-{self.run}"

    @property
    def trash(self) -> str:
        return f"{self.table}/_replaced-{self.run}"


def stage_partitions(
    df: DataFrame,
    table: str,
    partitions: Iterable[Sequence],
    columns: Sequence[str] = PARTITION_COLUMNS,
    fmt: str = "parquet",
    files_per_partition: dict[tuple, int] | None = None,
) -> Staged:
    """Writes df's rows beside the table, ready to replace the listed partitions.

    df must hold only rows of the listed partitions, else ValueError is raised.
    Formats with a log of their own, such as Delta, are refused: moving folders
    would break it. When `files_per_partition` gives a file count per partition
    (keyed by its values), rows are spread over that many writer tasks by a hash
    of the row, so each partition gets at most that many files.
    """
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"partitions of a {fmt} table cannot be replaced by moving folders")
    spark = df.sparkSession
    staged = Staged(table, uuid.uuid4().hex, sorted({partition_folder(spark, p, columns) for p in partitions}))
    if files_per_partition:
        count = F.lit(1)
        for values, k in files_per_partition.items():
            cond = F.lit(True)
            for c, v in zip(columns, values):
                cond = cond & (F.col(c).cast("string") == F.lit(str(v)))
            count = F.when(cond, F.lit(int(k))).otherwise(count)
        salt = F.pmod(F.xxhash64(*df.columns), count)
        out = df.repartition(*columns, salt)
    else:
        # Adaptive execution sizes the writer tasks and splits a very large
        # partition over several tasks instead of funnelling it into one.
        out = df.hint("rebalance", *columns)
    out.write.format(fmt).partitionBy(*columns).mode("errorifexists").save(staged.staging)
    stray = sorted(set(list_partitions(spark, staged.staging, columns)) - set(staged.partitions))
    if stray:
        discard(spark, [staged])
        raise ValueError(f"rows outside the partitions to replace: {', '.join(stray)}")
    return staged


def discard(spark: SparkSession, staged: Iterable[Staged]) -> None:
    """Deletes what this run staged and set aside."""
    for s in staged:
        for folder in (s.trash, s.staging):
            fs, p = _fs(spark, folder)
            fs.delete(p, True)


def _journal(table: str) -> str:
    """The record of a swap, beside the tables that it covers."""
    return f"{table.rsplit('/', 1)[0]}/_swap.json"


def _record(spark: SparkSession, staged: list[Staged]) -> str:
    """Writes down all moves of a swap; the record appears whole or not at all."""
    moves = []
    for s in staged:
        for rel in s.partitions:
            moves.append({"place": f"{s.table}/{rel}", "new": f"{s.staging}/{rel}", "gone": f"{s.trash}/{rel}", "filled": exists(spark, f"{s.staging}/{rel}")})
    journal = _journal(staged[0].table)
    fs, draft = _fs(spark, f"{journal}.{staged[0].run}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(moves).encode()))
    out.close()
    _move(fs, draft, _fs(spark, journal)[1])
    return journal


def _recorded(fs, journal) -> list[dict]:
    source = fs.open(journal)
    try:
        return json.loads(bytes(source.readAllBytes()).decode())
    finally:
        source.close()


def _finish(spark: SparkSession, moves: list[dict], done: list[tuple]) -> None:
    """Makes every move that has not been made yet."""
    for m in moves:
        fs, place = _fs(spark, m["place"])
        new, gone = (_fs(spark, m[k])[1] for k in ("new", "gone"))
        if m["filled"] and not fs.exists(new):
            continue
        if fs.exists(place):
            fs.mkdirs(gone.getParent())
            _move(fs, place, gone)
            done.append((fs, place, gone))
        if m["filled"]:
            fs.mkdirs(place.getParent())
            _move(fs, new, place)
            done.append((fs, new, place))


def recover(spark: SparkSession, table: str) -> bool:
    """Finishes a swap that a process left half done when it died; returns whether there was one.

    Every job that writes a table calls this first. All new contents were
    complete before the first move, so the swap can always be finished. What it
    replaced stays in the hidden folders of the dead run.
    """
    journal = _journal(table)
    if not exists(spark, journal):
        return False
    fs, p = _fs(spark, journal)
    _finish(spark, _recorded(fs, p), [])
    _move(fs, p, _fs(spark, f"{journal}.finished-{uuid.uuid4().hex}")[1])
    log.warning("finished the partition swap that %s recorded", journal)
    return True


def swap(spark: SparkSession, staged: list[Staged]) -> None:
    """Puts the staged partitions of one or more tables of the same folder in place, all or none.

    If a folder cannot be moved, those moved before are put back. If the process
    dies, the next job that writes here finishes the swap.
    """
    journal = _record(spark, staged)
    fs, p = _fs(spark, journal)
    done: list[tuple] = []
    try:
        _finish(spark, _recorded(fs, p), done)
    except Exception:
        for fs_of, source, target in reversed(done):
            _move(fs_of, target, source)
        fs.delete(p, False)
        discard(spark, staged)
        raise
    fs.delete(p, False)
    discard(spark, staged)


def replace_partitions(
    df: DataFrame,
    table: str,
    partitions: Iterable[Sequence],
    columns: Sequence[str] = PARTITION_COLUMNS,
    fmt: str = "parquet",
    files_per_partition: dict[tuple, int] | None = None,
) -> list[str]:
    """Make the listed partitions of `table` hold exactly df's rows for them; returns their folders."""
    recover(df.sparkSession, table)
    staged = stage_partitions(df, table, partitions, columns, fmt, files_per_partition)
    swap(df.sparkSession, [staged])
    return staged.partitions


def with_map_column(df: DataFrame) -> DataFrame:
    """The statistics rows as stored; a missing map_name is NULL."""
    if "map_name" not in df.columns:
        df = df.withColumn("map_name", F.lit(None).cast("string"))
    return df.select(*schemas.STORED_GAME_STATS.fieldNames())


def replace_build(
    stats: DataFrame, audit: DataFrame, stats_table: str, audit_table: str, partitions: Iterable[Sequence], fmt: str = "parquet"
) -> list[str]:
    """Replace the given partitions of the statistics table and of its audit together, or neither."""
    spark, partitions = stats.sparkSession, list(partitions)
    recover(spark, stats_table)
    staged: list[Staged] = []
    try:
        staged.append(stage_partitions(with_map_column(stats), stats_table, partitions, fmt=fmt))
        staged.append(stage_partitions(audit.select(*schemas.GAME_AUDIT_COLUMNS), audit_table, partitions, fmt=fmt))
    except Exception:
        discard(spark, staged)
        raise
    swap(spark, staged)
    return staged[0].partitions


def write_game_stats(df: DataFrame, table: str, partitions: Iterable[Sequence], fmt: str = "parquet") -> list[str]:
    """Replace the given league-year partitions of the statistics table with df's rows; map_name may be missing."""
    return replace_partitions(with_map_column(df), table, partitions, fmt=fmt)


def read_stored_game_stats(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Lazy scan of the statistics table with each game's map; league and year filters prune partitions."""
    if not exists(spark, table):
        return spark.createDataFrame([], schemas.STORED_GAME_STATS)
    columns = schemas.STORED_GAME_STATS.fieldNames()
    return spark.read.format(fmt).schema(schemas.STORED_GAME_STATS).load(table).select(*columns)


def read_game_stats(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """The statistics rows without maps."""
    return read_stored_game_stats(spark, table, fmt).select(*schemas.GAME_STATS_COLUMNS)


def write_game_audit(df: DataFrame, table: str, partitions: Iterable[Sequence], fmt: str = "parquet") -> list[str]:
    return replace_partitions(df.select(*schemas.GAME_AUDIT_COLUMNS), table, partitions, fmt=fmt)


def read_game_audit(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    if not exists(spark, table):
        return spark.createDataFrame([], schemas.GAME_AUDIT)
    return spark.read.format(fmt).schema(schemas.GAME_AUDIT).load(table).select(*schemas.GAME_AUDIT_COLUMNS)


def write_player_regions(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Write the unpartitioned region table; an existing table is an error."""
    df.select("league_region", "player_id").write.format(fmt).mode("errorifexists").save(table)


def read_player_regions(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schemas.PLAYER_REGION).load(table)
