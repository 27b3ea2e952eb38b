"""Completeness checks of the landed lake against what the mapping records expect."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake import DEFAULT_YEARS, LEAGUES
from spikelake.functions.events import game_file_keys

MASTER_FILES = ("leagues", "tournaments", "teams", "players", "mapping_data")
"""The master files every league folder holds under esports-data/."""


def _landed_json_paths(lake_files: DataFrame) -> DataFrame:
    """Landed paths with a trailing .gz removed, so gzipped files count as their .json path."""
    return lake_files.select(F.regexp_replace("file_path", r"\.gz$", "").alias("file_path")).distinct()


def missing_files(
    spark: SparkSession,
    mappings: DataFrame,
    lake_files: DataFrame,
    leagues: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Every file a build expects that has not landed (as .json or .json.gz).

    Expected per folder: the five master files, and one game file per distinct
    platform game id of the folder's mapping records (valid or not) and year.
    """
    leagues = list(LEAGUES if leagues is None else leagues)
    years = [int(y) for y in (DEFAULT_YEARS if years is None else years)]
    masters = spark.createDataFrame(
        [(a, f"{a}/esports-data/{name}.json") for a in leagues for name in MASTER_FILES],
        "league_alias string, file_path string",
    ).select("league_alias", F.lit("master").alias("kind"), F.lit(None).cast("int").alias("year"), "file_path")
    game_ids = (
        mappings.filter(F.col("league_alias").isin(leagues) & F.col("platform_game_id").isNotNull())
        .select("league_alias", "platform_game_id")
        .distinct()
    )
    games = game_ids.select(
        "league_alias", "platform_game_id", F.explode(F.array(*[F.lit(y) for y in years])).alias("year")
    ).select(
        "league_alias",
        F.lit("game").alias("kind"),
        "year",
        F.concat_ws("/", "league_alias", F.lit("games"), F.col("year").cast("string"), "platform_game_id").alias(
            "_stem"
        ),
    ).select("league_alias", "kind", "year", F.concat(F.col("_stem"), F.lit(".json")).alias("file_path"))
    expected = masters.unionByName(games)
    return expected.join(_landed_json_paths(lake_files), "file_path", "left_anti").select(
        "league_alias", "kind", "year", "file_path"
    )


def unmapped_game_files(events: DataFrame, mappings: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Landed game files whose platform game id no mapping record of the same folder names.

    event_rows counts the file's distinct (file_path, event_pos) rows; only
    the unmapped files' rows are deduplicated and counted.
    """
    landed = lake_files.select("file_path", *game_file_keys(F.col("file_path"))).filter(
        F.col("league_alias").isNotNull()
    )
    named = mappings.select("league_alias", "platform_game_id").distinct()
    unmapped = landed.join(named, ["league_alias", "platform_game_id"], "left_anti")
    counts = (
        events.select("file_path", "event_pos")
        .join(unmapped.select("file_path"), "file_path", "left_semi")
        .dropDuplicates(["file_path", "event_pos"])
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("event_rows"))
    )
    return unmapped.join(counts, "file_path", "left").select(
        "file_path",
        "league_alias",
        "year",
        "platform_game_id",
        F.coalesce(F.col("event_rows"), F.lit(0)).cast("bigint").alias("event_rows"),
    )
