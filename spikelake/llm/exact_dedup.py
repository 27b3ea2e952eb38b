"""Exact deduplication through a minimal perfect hash of the digests seen so far.

The distinct digests of the history are dealt into small groups. Each group
has a seed under which its n digests fall on the slots 0 to n-1, one each; a
slot holds the full digest and says where its winner lies and how many copies
it stands for. A document looks up its group, computes its slot and compares
the digest there byte by byte. What the history does not hold is grouped by
itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spikelake.llm.corpus import text_of, written

GROUP_DIGESTS = 4
"""Digests in a group on average."""

DIVISOR = 1_000_003
"""A seed s sends key x to slot (x mod (DIVISOR + s)) mod n."""

SEEDS = 16_384
"""Seeds tried. The rare group that none of them fits gets seed -1 and is searched slot by slot."""


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, row (unique), n_chars and digest of every document, written once.

    Texts are the same when they agree but for ASCII white space; a null counts
    as the empty text.
    """
    bare = F.translate(text_of("text"), " \t\n\x0b\x0c\r", "")
    rows = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.length(text_of("text")).cast("long").alias("n_chars"),
        F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"),
    )
    return written(rows, "digests")


def winners(rows: DataFrame) -> DataFrame:
    """One row per digest: its winner (longest text, then smallest doc_id, nulls last) and group size."""
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    best = rows.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return best.select("digest", F.struct("best.doc_id", "best.row", "group_size").alias("winner"))


def _key(digest: Column) -> Column:
    """60 bits of a digest as a number."""
    return F.conv(F.substring(F.hex(digest), 1, 15), 16, 10).cast("long")


def _group(digest: Column, groups: int) -> Column:
    return F.pmod(F.conv(F.substring(F.hex(digest), 17, 15), 16, 10).cast("long"), F.lit(groups))


def find_seeds(groups: list[np.ndarray]) -> np.ndarray:
    """For each group of keys the first seed that gives every key a slot of its own, or -1."""
    seeds = np.full(len(groups), -1, dtype=np.int64)
    sizes = np.array([len(g) for g in groups])
    for n in np.unique(sizes):
        left = np.flatnonzero(sizes == n)
        keys = np.array([groups[i] for i in left], dtype=np.int64).reshape(len(left), n)
        for seed in range(SEEDS if n < 60 else 0):
            slots = np.left_shift(1, keys % (DIVISOR + seed) % n)
            fits = np.bitwise_or.reduce(slots, axis=1) == (1 << int(n)) - 1
            seeds[left[fits]] = seed
            left, keys = left[~fits], keys[~fits]
            if not len(left):
                break
    return seeds


@F.pandas_udf(LongType())
def seed_of(keys: pd.Series) -> pd.Series:
    return pd.Series(find_seeds([np.asarray(k, dtype=np.int64) for k in keys]), dtype="int64")


def _slot(key: Column, seed: Column, n: Column) -> Column:
    return (key % (F.lit(DIVISOR) + seed) % n).cast("int")


def build_index(history: DataFrame, groups: int) -> DataFrame:
    """One row per group: its seed and its slots in order, each with a digest and its winner."""
    entry = F.struct(_key(F.col("digest")).alias("key"), "digest", "winner")
    packed = history.groupBy(_group(F.col("digest"), groups).alias("hash_group")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    seeded = packed.withColumn("seed", seed_of("entries.key"))
    slots = F.transform(
        "entries",
        lambda e: F.struct(_slot(e.key, F.col("seed"), F.size("entries")).alias("slot"), e.digest.alias("digest"), e.winner.alias("winner")),
    )
    return seeded.select("hash_group", "seed", F.sort_array(slots).alias("slots"))


def look_up(rows: DataFrame, index: DataFrame, groups: int) -> DataFrame:
    """Adds winner: that of the slot whose digest equals the row's, null if the index lacks it."""
    digest, slots = F.col("digest"), F.col("slots")
    at = F.get(slots, _slot(_key(digest), F.col("seed"), F.size(slots)))
    entry = F.when(F.col("seed") >= 0, at).otherwise(F.get(F.filter(slots, lambda s: s.digest == digest), F.lit(0)))
    found = rows.withColumn("hash_group", _group(digest, groups)).join(index, "hash_group", "left")
    found = found.withColumn("entry", entry)
    return found.select(*rows.columns, F.when(F.col("entry.digest") == digest, F.col("entry.winner")).alias("winner"))


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: which row of its group stays, and whether it is this one.

    `history` has the digests and winners of earlier documents, as `winners`
    gives them: their copies in `docs` all go. Without it, the digests that
    `docs` itself repeats are the history. Digests that the history lacks are
    grouped among themselves. Of rows that repeat a document entirely, id
    included, one stays. Documents without an id can win only over each other.
    """
    rows = digests(docs)
    if history is None:
        history = winners(rows).where("winner.group_size > 1")
    history = written(history, "history")
    groups = max(1, -(-history.count() // GROUP_DIGESTS))
    found = look_up(rows, build_index(history, groups), groups)
    new = found.where("winner is null").drop("winner")
    result = found.where("winner is not null").unionByName(new.join(winners(new), "digest"))
    return result.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("winner.group_size").alias("group_size"),
        F.coalesce(F.col("row") == F.col("winner.row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
