"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least min_similarity per cent. Each set is hashed once; the smallest
hash in each of BINS ranges is its signature, and an empty range borrows from
one that a hash of its number picks (optimal densification). Bands of the
signature put sets into buckets. In a bucket only the pairs with its centre are
compared at first, on the full sets. Only in buckets that then still hold
several components are the members outside the largest one compared with the
rest; where those are many, only with members that share a rare shingle and can
reach the similarity by its rank in both sets.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from spikelake.llm.components import components
from spikelake.llm.corpus import text_of, written
from spikelake.llm.shingles import mixed, shingle_set

MIN_SIMILARITY = 80
"""Per cent of the shingles of two documents that both have, unless the caller sets another limit."""

BANDS, ROWS = 32, 5
"""Two sets with similarity 0.8 share no band with a chance of (1 - 0.8**5)**32, 3e-6; with 0.85 it is below 1e-7."""

BINS = BANDS * ROWS

OUTLIERS = 4
"""Members outside a bucket's largest component that are each compared with the whole bucket."""


@functools.cache
def _borrowing(turn: int) -> np.ndarray:
    """For each bin the next 64 bins it may borrow from."""
    tries = np.arange(64 * turn, 64 * (turn + 1), dtype=np.uint64)
    bins = np.arange(1, BINS + 1, dtype=np.uint64)[:, None]
    return (mixed(bins << np.uint64(32) | tries) % np.uint64(BINS)).astype(np.int64)


BIN_STARTS = np.array([-(-(i << 64) // BINS) for i in range(BINS)], dtype=np.uint64)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The hash of each band of the signature of a sorted, non-empty set."""
    first = np.searchsorted(shingles, BIN_STARTS)
    filled = first < np.append(first[1:], len(shingles))
    source = np.where(filled, np.arange(BINS), -1)
    turn = 0
    while (empty := np.flatnonzero(source < 0)).size:
        choices = _borrowing(turn)[empty]
        hits = filled[choices]
        source[empty] = np.where(hits.any(1), choices[np.arange(len(empty)), hits.argmax(1)], -1)
        turn += 1
    signature = shingles[first[source]].reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.T:
        key = mixed(key * np.uint64(31) + column)
    return key.view(np.int64)


SIGNED = StructType(
    [StructField("n_shingles", LongType()), StructField("digest", BinaryType()), StructField("bands", ArrayType(LongType()))]
)


@F.pandas_udf(SIGNED)
def signed(texts: pd.Series) -> pd.DataFrame:
    sets = map(shingle_set, texts)
    rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands(s) if len(s) else None) for s in sets]
    return pd.DataFrame(rows, columns=SIGNED.names)


@F.pandas_udf(ArrayType(LongType()))
def shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shingle_set(t).view(np.int64))


def _confirmed(pairs: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """The pairs a, b whose full sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    # sets of very different size cannot reach the similarity
    sizes = F.least(F.size("set_a"), F.size("set_b")) * 100 >= F.greatest(F.size("set_a"), F.size("set_b")) * min_similarity
    return pairs.join(left, "a").join(right, "b").where(sizes & (100 * both >= min_similarity * union)).select("a", "b")


def _open(members: DataFrame) -> DataFrame:
    """The members (key, node, component) of buckets that hold more than one component."""
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    keys = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.count("*").alias("parts"))
    keys = keys.where("parts > 1").select("key", F.col("main.component").alias("main"), (F.col("all") - F.col("main.n")).alias("outliers"))
    return members.join(keys, "key")


def _rare_keys(nodes: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """node, key, rank and size: the rarest shingles of each set, as far as another set has them too.

    Of two sets with the wanted similarity, each has one of its rarest shingles
    in common with the other's, if as many are taken as the smaller may lack,
    and one more.
    """
    items = sets.join(nodes, "node").select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    counts = items.groupBy("key").agg(F.count("*").alias("n"))
    ranked = items.join(counts, "key").withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy("n", "key")))
    lacking = F.floor(F.col("size") * (100 - min_similarity) / 100)
    return ranked.where((F.col("rank") <= lacking + 1) & (F.col("n") > 1)).select("node", "key", "rank", "size")


def _across(members: DataFrame, possible: Column) -> DataFrame:
    """Possible pairs of members of a bucket, one of them outside its largest component and the other in another than it."""
    outliers = members.where("component != main").select("key", *(F.col(c).alias(f"other_{c}") for c in members.columns if c != "key"))
    pairs = members.join(outliers, (members["key"] == outliers["key"]) & (F.col("component") != F.col("other_component")) & possible)
    return pairs.select(F.least("other_node", "node").alias("a"), F.greatest("other_node", "node").alias("b")).distinct()


def _left_over(members: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """Pairs in open buckets whose link could still join two components."""
    members = written(_open(members), "open-buckets")
    crowd = members.where(F.col("outliers") > OUTLIERS).select("node", "component").distinct()
    rare = written(_rare_keys(crowd.select("node"), sets, min_similarity).join(crowd, "node"), "rare-shingles")
    # the first rare shingle that two sets share bounds their overlap: what ranks before it, the other set lacks
    overlap = 1 + F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank"))
    enough = overlap * (100 + min_similarity) >= min_similarity * (F.col("size") + F.col("other_size"))
    few = members.where(F.col("outliers") <= OUTLIERS)
    return _across(few, F.lit(True)).unionByName(_across(_open(rare), enough)).distinct()


def link(docs: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """One row per document: n_shingles, component_id (the smallest doc_id it is linked with, directly or not) and kept.

    Also has text_hash, which together with doc_id finds the row again. A text
    without words, or a null, is linked with nothing. Texts with equal sets
    count as one in the search. Of each component the row with the smallest
    doc_id is kept, one if rows are repeated. Rows without an id are kept only
    if no linked row has one.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), signed(text_of("text")).alias("s"))
    rows = written(rows.select("doc_id", "text_hash", "row", "s.*"), "signatures")
    worded = rows.where("n_shingles > 0")
    nodes = written(worded.groupBy("digest").agg(F.min("row").alias("node"), F.first("bands").alias("bands")), "distinct-sets")

    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(keys.join(shared, "key"), "buckets")
    # the centre is the member that shares most buckets, such as the original of many edited copies
    ties = members.groupBy("node").agg(F.sum("n").alias("ties"))
    centres = members.join(ties, "node").groupBy("key").agg(F.max(F.struct("ties", "node")).alias("centre"))
    members = written(members.join(centres, "key").select("key", "node", F.col("centre.node").alias("centre")), "stars")

    wanted = written(members.select("node").distinct().join(rows.select(F.col("row").alias("node"), "doc_id", "text_hash"), "node"), "candidates")
    # in a struct, missing ids are equal
    wanted = wanted.select("node", "text_hash", F.struct("doc_id").alias("id"))
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"), F.struct("doc_id").alias("id"))
    # one plan at every size: texts meet the wanted rows by a sorted merge
    texts = texts.join(wanted.hint("merge"), ["text_hash", "id"])
    # repeated rows all meet the same node, which needs its set once; grouped as joined, no text moves again
    texts = texts.groupBy("text_hash", "id").agg(F.first("node").alias("node"), F.first("text").alias("text"))
    sets = written(texts.select("node", shingles("text").alias("shingles")), "sets")

    stars = members.where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    links = written(_confirmed(stars, sets, min_similarity), "star-links")
    known = components(links)
    placed = members.join(known, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    # what is known hangs under its component already, so only new links take further rounds
    more = _confirmed(_left_over(placed, sets, min_similarity), sets, min_similarity)
    links = known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    linked = nodes.join(components(links), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))

    alone = rows.where("n_shingles = 0").withColumn("component", F.col("row"))
    all_rows = worded.join(linked, "digest").unionByName(alone).select("doc_id", "text_hash", "row", "n_shingles", "component")
    all_rows = written(all_rows, "components")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    firsts = all_rows.groupBy("component").agg(first).select("component", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    joined = all_rows.join(firsts, "component")
    return joined.select("doc_id", "n_shingles", "component_id", (F.col("row") == F.col("first_row")).alias("kept"), "text_hash")


def keep_one(docs: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: one of each component stays, with its columns as they were."""
    kept = link(docs, min_similarity).where("kept").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_hash"))
    found = rows.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    return found.dropDuplicates(["id", "hash"]).select("doc.*")
