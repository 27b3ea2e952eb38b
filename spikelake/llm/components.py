"""Connected components of a graph of links, distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import written


def _nearest(edges: DataFrame) -> DataFrame:
    """Adds least: the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least.withColumn("least", F.least("a", "least")), "a")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that has a link.

    `links` has columns a and b. Alternates two steps that hang neighbours
    under the smallest node they know of until nothing changes, which takes
    rounds in proportion to the logarithm of the longest path. A node with
    many links never has to fit one task.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        small = _nearest(large)
        hung = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        edges = written(hung.where("a != b").distinct(), "links")
