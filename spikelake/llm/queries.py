"""Queries of (spark, folder of tables), each applying one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelake.llm import bpe, exact_dedup, licenses, line_dedup, main_text, mixing, near_dedup, ngram_model, personal_data, quality_classifier, quality_rules
from spikelake.llm.corpus import read


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text they decode to."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, tokenizer_file()).drop("text"), tokenizer_file())
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.deduplicate(read(spark, folder, "documents", "doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    return quality_rules.verdicts(docs, read(spark, folder, "labels", "doc_id", "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier score of every document, trained on those that are not held out."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    model = quality_classifier.train(docs, read(spark, folder, "labels", "doc_id", "quality"))
    return quality_classifier.scores(docs, model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and the target of its source."""
    mixed = mixing.mix(read(spark, folder, "documents", "doc_id", "source", "text"))
    words = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["n_words"])
    return mixed.select("doc_id", "size", "source_size", "target", F.coalesce(words, F.lit(0)).alias("taken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find(read(spark, folder, "documents", "doc_id", "text")).drop("text")
    spans = F.col("personal_data")
    base = personal_data.BASE_KINDS
    counts = [F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] != k.name), True)).cast("long").alias(f"n_{k.name}") for k in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.listed(F.filter(spans, lambda s: s["rank"] < len(base))), 256).alias("base_sha256"),
        personal_data.listed(spans).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates of every document, and which of them stays."""
    return near_dedup.link(read(spark, folder, "documents", "doc_id", "text"), min_similarity=85).drop("text_hash")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract(read(spark, folder, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of line runs that the corpus repeats."""
    return line_dedup.delete_repeated_lines(read(spark, folder, "documents", "doc_id", "text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document: how many, which licenses, and where."""
    found = licenses.find(read(spark, folder, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct("licenses.license")).alias("licenses"),
        F.transform("licenses", lambda m: F.concat_ws(":", m["license"], m["start"], m["end"])).alias("notices"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model of those that are not held out."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.scores(docs.withColumn("held_out", held_out), model).drop("text")
