"""Readers of the corpus tables, and the words every operator counts by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake.plans.staging import new_run_folder, stage

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """One table of a corpus folder, pruned to the named columns (all of them if none is named)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return df.select(*columns) if columns else df


def text_of(column: str) -> Column:
    """The text of a column, a null counting as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in a fresh folder under the session's checkpoint folder.

    Written once and read back, so later steps never recompute it and a lost
    executor costs no more than a re-read.
    """
    return stage(df, new_run_folder(df.sparkSession, f"corpus-{name}"))
