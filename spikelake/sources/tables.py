"""Readers for the landed tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikelake.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


SPREAD_TABLES = ("game_events",)
"""Tables whose rows cost much CPU each (JSON text): an under-split scan of them is spread out."""


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer splits than cores.

    A large table has far more splits than cores and is returned as it is,
    with no shuffle; a table stored as one unsplittable file would otherwise
    be parsed by a single task. Filters and column pruning still reach the
    scan below the round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema, so scans prune and push filters."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    return spread(df) if name in SPREAD_TABLES else df


class Lake:
    """The landed tables of one lake root, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
