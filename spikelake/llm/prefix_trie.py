"""The trie of conversations that begin alike, built by truncation peeling.

Work descends from the deepest turn. At each depth the conversations that end
there meet the nodes that survive from below; all that agree in their turns so
far become one node, which is complete once it exists: its members, children,
leaves and savings are summed in the same grouping that finds it. Then every
node loses its last turn and the next depth is grouped.

Turns travel as digests, and a node's key is a digest of all its turns, so texts
are read once. What lies below the last point that a conversation can share with
another is a chain that needs no grouping; it is cut off in one step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import WORD, written
from spikelake.plans.staging import new_run_folder

ROOT = b""
"""Key of the node without turns."""

PROBED_DEPTHS = [8 * 2**i for i in range(26)]
"""Depths at which a conversation is tested for having its turns to itself."""

RUN_IDS = 256
"""Ids joined to one text before the texts of a node are hashed in order."""


def _chained(digests: pd.Series, words: pd.Series) -> pd.DataFrame:
    """Key of every beginning of a conversation, and the words from each turn to the end."""
    keys = []
    for turns in digests:
        key, chain = ROOT, []
        for turn in turns:
            key = hashlib.md5(key + turn).digest()
            chain.append(key)
        keys.append(chain)
    return pd.DataFrame({"keys": keys, "words_from": [np.cumsum([0, *w[::-1]])[::-1].tolist() for w in words]})


def conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """conv_id, keys and words_from of every conversation; only digests and counts of turns are gathered."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    packed = turns.where("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conv_ids is not None:
        packed = conv_ids.select("conv_id").where("conv_id is not null").distinct().join(packed, "conv_id", "left")
    digests, words = (F.coalesce(F.col(f"t.{c}"), F.array().cast(kind)) for c, kind in (("digest", "array<binary>"), ("words", "array<bigint>")))
    chained = F.pandas_udf(_chained, "keys array<binary>, words_from array<long>")
    return packed.select(F.col("conv_id").cast("long").alias("conv_id"), chained(digests, words).alias("c")).select("conv_id", "c.*")


def _joined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        runs = part.groupby(["node", np.arange(len(part)) // RUN_IDS], sort=False)["conv_id"]
        yield pd.DataFrame({"node": [node for (node, _), _ in runs], "first": runs.min().to_numpy(), "ids": [",".join(map(str, ids)) for _, ids in runs]})


def _hashed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, sha = None, hashlib.sha256()
    for part in parts:
        done = []
        for row in part.itertuples():
            if row.node == node:
                sha.update(f",{row.ids}".encode())
                continue
            if node is not None:
                done.append((node, sha.hexdigest()))
            node, sha = row.node, hashlib.sha256(row.ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, sha.hexdigest())], columns=["node", "ends_sha256"])


def hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of each node.

    Ids are sorted and joined in runs over all tasks; only the short list of
    runs of a node passes one task, which hashes it as a stream.
    """
    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(_joined, "node binary, first long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInPandas(_hashed, "node binary, ends_sha256 string")


def _distinct(convs: DataFrame) -> DataFrame:
    """One row per distinct conversation, with the depth from which it shares nothing (`top`), written once."""
    ends = written(convs.withColumn("node", F.coalesce(F.get("keys", F.size("keys") - 1), F.lit(ROOT))), "conversations")
    least = F.min(F.struct("conv_id", "keys", "words_from")).alias("m")
    same = ends.groupBy("node").agg(least, F.count("*").alias("n_convs")).join(hashed_ids(ends.select("node", "conv_id")), "node")
    same = written(same.select("node", "m.*", "n_convs", "ends_sha256"), "distinct-conversations")
    probes = F.explode(F.filter(F.array(*map(F.lit, PROBED_DEPTHS)), lambda d: d <= F.size("keys")))
    probed = same.select("node", "keys", probes.alias("depth")).select("node", "depth", F.get("keys", F.col("depth") - 1).alias("key"))
    alone = probed.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.min("depth").alias("depth")).where("n = 1")
    tops = alone.groupBy("node").agg(F.min("depth").alias("top"))
    return written(same.join(tops, "node", "left").withColumn("top", F.coalesce("top", F.size("keys"))), "peeled-conversations")


NODE = ("key", "parent", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _tails(convs: DataFrame) -> DataFrame:
    """Nodes below the top of each conversation: a chain of its own."""
    size, depth = F.size("keys"), F.col("depth")
    below = convs.where(F.col("top") < size).withColumn("depth", F.explode(F.sequence(F.col("top") + 1, size)))
    return below.select(
        depth, F.get("keys", depth - 1).alias("key"), F.get("keys", depth - 2).alias("parent"), "conv_id", "n_convs",
        (depth < size).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.get("words_from", depth - 1)).alias("saved_tokens"),
        F.when(depth == size, F.col("ends_sha256")).alias("ends_sha256"), F.col("conv_id").alias("parent_conv_id"),
    )


def _key(keys: str, depth: int):
    return F.get(keys, F.lit(depth - 1)) if depth else F.lit(ROOT)


def _peeled(convs: DataFrame, deepest: int) -> DataFrame:
    """All nodes from the deepest top up to the root, one grouping for each depth."""
    spark, folder = convs.sparkSession, new_run_folder(convs.sparkSession, "trie")
    has_tail = F.col("top") < F.size("keys")
    ended = convs.select(
        "top", F.struct("conv_id", F.slice("keys", 1, F.col("top")).alias("keys"), "words_from").alias("member"), "n_convs",
        has_tail.cast("long").alias("n_children"), has_tail.cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.get("words_from", "top")).alias("saved_tokens"), F.when(~has_tail, F.col("ends_sha256")).alias("ends_sha256"),
    )
    survivors = None
    for depth in range(deepest, -1, -1):
        rows = ended.where(F.col("top") == depth).drop("top")
        if survivors is not None:
            stripped = survivors.withColumn("n_children", F.lit(1).cast("long")).withColumn("ends_sha256", F.lit(None).cast("string"))
            rows = rows.unionByName(stripped.select(*rows.columns))
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        nodes = rows.groupBy(_key("member.keys", depth).alias("key")).agg(F.min("member").alias("member"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        words = F.get("member.words_from", F.lit(depth - 1)) - F.get("member.words_from", F.lit(depth)) if depth else F.lit(0)
        nodes = nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * words)
        parent = _key("member.keys", depth - 1) if depth else F.lit(None).cast("binary")
        nodes.withColumn("parent", parent).write.parquet(f"{folder}/depth={depth}")
        survivors = spark.read.parquet(f"{folder}/depth={depth}")
    return spark.read.parquet(folder).withColumn("conv_id", F.col("member.conv_id"))


def build(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation: its members, children, leaves and savings.

    `turns` has conv_id, turn, role and text; `conv_ids` adds conversations that
    have no turns. Turns go by number, a null first, turns of the same number by
    role and a digest of the text. A null role or text counts as empty, repeated
    rows as repeated turns; rows without conv_id take no part; no conversations
    give no nodes. saved_tokens is what storing shared turns once would save, in
    words, over the whole subtree. A conversation has to fit a row with some 50
    bytes a turn. The number of jobs grows with the longest beginning that
    conversations share.
    """
    convs = _distinct(conversations(turns, conv_ids))
    deepest = convs.agg(F.max("top")).first()[0]
    peeled = _peeled(convs, deepest or 0)
    parents = peeled.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = peeled.select("depth", *NODE).join(parents, "parent", "left").unionByName(_tails(convs))
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"), F.lower(F.hex("key")).alias("node"),
    )
