"""Line deduplication over a suffix array of lines.

Every line is a symbol and every document a sequence of them. Prefix doubling
ranks the suffixes of all documents by their first 1, 2, 4, ... lines. Suffixes
that share their first n lines form an interval of the suffix array whose
longest common prefix is at least n; for any n it is named by two overlapping
ranks of the next smaller power of two. A run of lines counts as repeated when
it has at least MIN_WORDS words. Such runs are found as the shortest stretches
from each line on, and up to each line, that have so many words; together they
cover exactly the maximal repeated runs. The first copy of a run stays and
later ones are deleted.

Only lines that occur more than once take part: a run never crosses another.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelake.llm.corpus import WORD, text_of, written

MIN_WORDS = 50
"""Words in a run from which its later copies go."""


def _ranked(keys: DataFrame, *order: str) -> DataFrame:
    """Adds rank to distinct rows, which rises in their order but not in steps of one.

    Rows are dealt out by ranges, so every task ranks its own range.
    """
    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return written(ranged.withColumn("rank", F.monotonically_increasing_id()), "ranks")


def _lines(docs: DataFrame) -> DataFrame:
    """doc, at, line, words and rank of every line with a word that occurs more than once.

    doc tells documents apart by id and text; at numbers the lines with a word,
    line all lines of the document.
    """
    numbered = F.transform(F.split(text_of("text"), "\n", -1), lambda x, i: F.struct(i.alias("line"), x.alias("content")))
    worded = F.filter(numbered, lambda x: x["content"].rlike(WORD))
    lines = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), F.posexplode(worded).alias("at", "x"))
    words = F.regexp_count("x.content", F.lit(WORD)).alias("words")
    lines = lines.select("doc", "at", "x.line", words, F.md5(F.col("x.content").cast("binary")).alias("symbol"))
    lines = written(lines, "lines")
    symbols = _ranked(lines.groupBy("symbol").agg(F.count("*").alias("n")).where("n > 1").select("symbol"), "symbol")
    return written(lines.join(symbols, "symbol").drop("symbol").distinct(), "repeated-lines")


def _doubled(ranks: DataFrame, width: int) -> DataFrame:
    """Ranks by the first 2 * width lines of the suffixes that share these, from those by the first width."""
    after = ranks.select("doc", (F.col("at") - width).alias("at"), F.col("rank").alias("next"))
    pairs = written(ranks.join(after, ["doc", "at"]), "pairs")
    shared = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").select("rank", "next")
    new = _ranked(shared.withColumnRenamed("rank", "old"), "old", "next").withColumnRenamed("next", "after")
    return pairs.join(new, (F.col("old") == pairs["rank"]) & (F.col("after") == F.col("next"))).select("doc", "at", new["rank"])


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """doc, at and length of the shortest stretches of repeated lines with min_words words, from and up to each line."""
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc").orderBy("at"))
    in_run = Window.partitionBy("doc", "run")
    total = F.sum("words").over(in_run.orderBy("at"))
    rows = lines.withColumn("run", run).withColumn("end", total).withColumn("start", F.col("end") - F.col("words"))
    onward = in_run.orderBy("start").rangeBetween(0, min_words - 1)
    back = in_run.orderBy("end").rangeBetween(1 - min_words, 0)

    def stretch(window: Window) -> Column:
        return F.when(F.sum("words").over(window) >= min_words, F.struct(F.min("at").over(window).alias("at"), F.count("*").over(window).alias("length")))

    both = rows.select("doc", F.array(stretch(onward), stretch(back)).alias("both")).select("doc", F.explode("both").alias("s"))
    return both.where("s is not null").select("doc", "s.*").distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc and line of every line to delete: it lies in a later copy of a run of at least min_words words.

    The first copy is the one in the smallest doc_id (a null before all), then
    the earliest in the text. Where copies overlap in one document, the lines of
    the first stay.
    """
    lines = _lines(docs)
    stretches = written(_stretches(lines, min_words), "stretches")
    longest = stretches.agg(F.max("length")).first()[0] or 1
    levels = [lines.select("doc", "at", "rank")]
    while 2 ** len(levels) <= longest:
        levels.append(written(_doubled(levels[-1], 2 ** (len(levels) - 1)), "doubled-ranks"))
    ranks = functools.reduce(DataFrame.unionByName, [x.withColumn("level", F.lit(i)) for i, x in enumerate(levels)])

    level = F.floor(F.log2("length") + 1e-9).cast("int")
    left = ranks.withColumnRenamed("rank", "left")
    right = ranks.select("doc", "level", F.col("at").alias("last"), F.col("rank").alias("right"))
    named = stretches.withColumn("level", level).withColumn("last", (F.col("at") + F.col("length") - F.pow(F.lit(2), "level")).cast("int"))
    named = written(named.join(left, ["doc", "level", "at"]).join(right, ["doc", "level", "last"]), "intervals")
    interval = ["length", "left", "right"]
    first = named.groupBy(interval).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = named.join(first, interval).where(F.struct("doc", "at") != F.col("first"))
    own = F.when(F.col("doc") == F.col("first.doc"), F.col("first.at") + F.col("length"))
    start = F.greatest("at", own)
    end = F.col("at") + F.col("length") - 1
    deleted = copies.where(start <= end).select("doc", F.explode(F.sequence(start, end)).alias("at")).distinct()
    return deleted.join(lines.select("doc", F.col("at").cast("long").alias("at"), "line"), ["doc", "at"]).select("doc", "line")


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs, with n_deleted: how many lines went.

    A text that loses all its words becomes empty; others keep their remaining
    lines as they were. Null and empty texts stay. n_chars, if there is such a
    column, follows the text. Rows that repeat a document entirely, id
    included, count as one document and are all treated alike.
    """
    gone = repeated_runs(docs, min_words).groupBy("doc").agg(F.collect_set("line").alias("gone"))
    gone = written(gone.select(F.col("doc.doc_id").alias("id"), F.col("doc.text_hash").alias("hash"), "gone"), "deleted-lines")
    names = [c for c in docs.columns if c != "n_deleted"]
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64("text").alias("text_hash"))
    # one plan at every size: documents meet their deleted lines by a sorted merge
    rows = rows.join(gone.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    left = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda x, i: ~F.array_contains("gone", i)), "\n")
    rows = rows.withColumn("left", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left))
    rows = rows.withColumn("left", F.when(F.col("gone").isNull() | F.col("left").rlike(WORD), F.col("left")).otherwise(""))
    new = {"text": F.col("left"), "n_chars": F.when(F.col("gone").isNull(), F.col("row")["n_chars"]).otherwise(F.length("left"))} if "n_chars" in names else {"text": F.col("left")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in names), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_deleted"))
