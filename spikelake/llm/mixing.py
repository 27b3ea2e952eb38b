"""Mixes the documents of several sources to target weights.

Each source's words are packed, document after document, into blocks of fixed
length. The mix has as many slots as the targets need blocks. A pseudorandom
permutation of all slots deals them out to output shards, so the number of
slots that a source gets in a shard is a multinomial draw, given that the
source's total is its target. Within a source, slot s holds the block that a
second permutation gives for index s; a source that is taken more than once
over has a new permutation for each time. The permutations can be computed
from either end, so every block finds its slots by itself and no table of
slots has to be shuffled to join the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelake.llm.corpus import WORD, text_of, written

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
WEIGHTS = (5, 2, 1)
"""Weights of the sources in order of their names, repeating."""

MAX_REPEATS = 3
"""A source gives at most so many times its own words."""

SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"
"""A word with the white space after it, the first one also with what stands before it."""

ORDER = ["doc_id", "text_hash"]
"""Documents of a source are packed in an order that only they decide, so that the mix doesn't depend on how files are read."""

BUCKET_ROWS = 256
ROUNDS = 10


def permuted(x: Column, n: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 to n-1, chosen by seed, puts x.

    A swap-or-not shuffle: each round pairs every number with another and
    swaps the pair or not, by a hash that both share.
    """

    def swap(at: Column, round_: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*seed, round_), n) - at, n)
        return F.when(F.xxhash64(*seed, round_, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def targets(rows: DataFrame) -> DataFrame:
    """One row per source: its size in words, its target, its blocks and the slots it gets.

    Targets share the words of all sources by weight. None exceeds MAX_REPEATS
    times its source's size; what is above goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(in_order) - 1) % len(WEIGHTS))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Fill all sources to one level per unit of weight; those that are full earlier stand first.
    top = MAX_REPEATS * F.col("source_size")
    filling = Window.orderBy(top / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(top).over(earlier), F.lit(0))
    levels = sizes.withColumn("level", left / F.sum("weight").over(later))
    level = F.max("level").over(Window.partitionBy())
    filled = levels.withColumn("target", F.least(top.cast("double"), level * F.col("weight")))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size"))), F.lit(0)).cast("long")
    counted = filled.withColumn("blocks", blocks).withColumn("slots", slots)
    first = F.sum("slots").over(in_order) - F.col("slots")
    total = F.sum("slots").over(Window.partitionBy())
    return counted.select("source", "source_size", "target", "blocks", "slots", first.alias("first_slot"), total.alias("all_slots"))


def _before(order: list[str], value: str, *within: str) -> Column:
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def placed(rows: DataFrame) -> DataFrame:
    """Adds start: how many words of the same source stand before the document.

    Summed within small buckets, then over buckets and over groups of buckets,
    so that no task needs all rows of a large source.
    """
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*ORDER), F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("wide", F.floor(F.col("bucket") / BUCKET_ROWS))
    wide = sums.groupBy("source", "wide").agg(F.sum("words").alias("words"))
    wide = wide.select(F.col("source").alias("s"), F.col("wide").alias("w"), _before(["wide"], "words", "source").alias("wide_start"))
    sums = sums.withColumn("bucket_start", _before(["bucket"], "words", "source", "wide"))
    sums = sums.join(wide, F.col("source").eqNullSafe(F.col("s")) & (F.col("wide") == F.col("w")))
    sums = sums.select("s", F.col("bucket").alias("b"), (F.col("wide_start") + F.col("bucket_start")).alias("bucket_start"))
    rows = rows.withColumn("start", _before(ORDER, "size", "source", "bucket"))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    return rows.withColumn("start", F.col("start") + F.col("bucket_start")).drop("s", "b", "bucket", "bucket_start")


def mix(docs: DataFrame, *carry: str) -> DataFrame:
    """One row per document: its size, its source's size and target, and the pieces that the mix takes.

    A piece is the part of the document that lies in one block, once for each
    slot the block fills: slot (its place in the mix), first (word, from 0) and
    n_words. `carry` names further columns to keep, in a struct named doc.
    Documents without a word give no piece, and a null source is a source like
    any other. Repeated rows count as documents of their own. The same documents
    give the same mix, however they are partitioned and ordered.
    """
    size = F.regexp_count(text_of("text"), F.lit(WORD)).cast("long")
    kept = [F.struct(*carry).alias("doc")] if carry else []
    rows = written(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(text_of("text")).alias("text_hash"), *kept), "sizes")
    sources = written(targets(rows).withColumnRenamed("source", "source_name"), "sources")
    laid = placed(rows).join(sources, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
    end = F.col("start") + F.col("size")
    key = F.coalesce("source", F.lit("")), F.col("source").isNull()

    def pieces(block: Column) -> Column:
        first = F.greatest(block * BLOCK_WORDS, F.col("start"))
        n_words = F.least((block + 1) * BLOCK_WORDS, end) - first
        turns = F.sequence(F.lit(0), F.ceil(F.col("slots") / F.col("blocks")).cast("int") - 1)
        slots = F.transform(turns, lambda t: t * F.col("blocks") + permuted(block, F.col("blocks"), *key, t))
        return F.transform(
            F.filter(slots, lambda s: s < F.col("slots")),
            lambda s: F.struct((F.col("first_slot") + s).alias("slot"), (first - F.col("start")).alias("first"), n_words.alias("n_words")),
        )

    blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    taken = F.when((F.col("size") > 0) & (F.col("slots") > 0), F.flatten(F.transform(blocks, pieces)))
    return laid.withColumn("pieces", taken)


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself, in the columns of documents, with shard and slot: one row per piece.

    The text of a piece is cut from the document as it stands, each word with
    the white space after it, so line breaks and indentation stay and all pieces
    of a document together are its whole text. n_chars, if there is such a
    column, is that of the piece. Sort by slot for the final order.
    """
    mixed = mix(docs, *docs.columns).where(F.size("pieces") > 0)
    words = mixed.withColumn("words", F.regexp_extract_all("doc.text", F.lit(SPACED_WORD), F.lit(0)))

    def cut(p: Column) -> Column:
        text = F.array_join(F.slice("words", (p["first"] + 1).cast("int"), p["n_words"].cast("int")), "")
        place = permuted(p["slot"], F.col("all_slots"), F.lit("shards"))
        return F.struct(place.alias("slot"), text.alias("text"))

    pieces = words.select("doc", F.explode(F.transform("pieces", cut)).alias("piece"))
    new = {"text": F.col("piece.text"), "n_chars": F.length("piece.text").cast("long")}
    columns = [new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    slot = F.col("piece.slot")
    return pieces.select(*columns, F.floor(slot / SHARD_BLOCKS).alias("shard"), slot.alias("slot"))
