"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage is a function of (spark, docs, folder of tables) and gives the
documents for the next one, which reads them from a table written in between.
All stages but the last give the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikelake.llm import bpe, line_dedup, mixing, near_dedup, quality_rules
from spikelake.llm.corpus import read, written
from spikelake.llm.queries import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read(spark, folder, "labels", "doc_id", "quality"))


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents that consist of nothing else."""
    left = line_dedup.delete_repeated_lines(docs)
    return left.where("n_deleted = 0 or text != ''").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.keep_one(docs, min_similarity=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources to their target weights; each row is a piece of a document as the mix takes it."""
    return mixing.mixed_texts(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of every text."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
