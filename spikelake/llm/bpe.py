"""Byte-pair encoding of whole texts and back.

A long text is cut into pieces that are encoded in parallel. The pieces' ids
are then joined pairwise, as a tree: around each join a window of tokens is
encoded again and grows until, at both of its ends, it gives the very tokens
that stand there already. Everything beyond is then what an encoding of the
whole text gives.

The vocabulary is a tokenizer's JSON file (byte-level BPE). The driver reads
it and sends it to the tasks; its size does not depend on the data.
"""

from __future__ import annotations

import functools
import json
from typing import Protocol

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import text_of

PIECE_CHARS = 32_768
"""Longest text that is encoded in one go."""

WINDOW = 32
"""Tokens on either side of a join that are encoded again at first."""

AGREE = 8
"""Tokens that must come out unchanged at each end of the window."""

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level BPE splits a text into words before it merges bytes."""


class Codec(Protocol):
    def encode(self, text: str) -> np.ndarray: ...

    def decode(self, ids: np.ndarray) -> bytes: ...


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes and decodes with the vocabulary of a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_of_char()
        ranks = {
            bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self._encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def _starts_character(data: bytes) -> bool:
    return not data or data[0] & 0xC0 != 0x80


def join_ids(bpe: Codec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of two adjoining texts as one, from the ids of each."""
    window = WINDOW
    while True:
        i, j = max(0, len(left) - window), min(len(right), window)
        while i > 0 and not _starts_character(bpe.decode(left[i : i + 1])):
            i -= 1
        while j < len(right) and not _starts_character(bpe.decode(right[j : j + 1])):
            j += 1
        middle = bpe.encode(bpe.decode(np.concatenate([left[i:], right[:j]])).decode())
        left_agrees = i == 0 or np.array_equal(middle[:AGREE], left[i : i + AGREE])
        right_agrees = j == len(right) or np.array_equal(middle[-AGREE:], right[j - AGREE : j])
        if left_agrees and right_agrees:
            return np.concatenate([left[:i], middle, right[j:]])
        window *= 2


def join_all(bpe: Codec, pieces: list[np.ndarray]) -> np.ndarray:
    """Ids of adjoining texts as one, halves before wholes."""
    while len(pieces) > 1:
        pairs = [join_ids(bpe, *pieces[k : k + 2]) for k in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pieces) // 2 * 2 :]
    return pieces[0]


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_file: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Adds token_ids: the ids of the whole text as little-endian unsigned 32-bit integers.

    A null text has no ids. Special tokens written out in a text get their own
    id. Repeated rows are encoded each on their own. A column of documents
    named token_ids is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.pandas_udf("binary")
    def encode_text(texts: pd.Series) -> pd.Series:
        bpe = codec(vocabulary.value)
        return texts.map(lambda t: bpe.encode(t).tobytes())

    @F.pandas_udf("binary")
    def join_pieces(pieces: pd.Series) -> pd.Series:
        bpe = codec(vocabulary.value)
        return pieces.map(lambda ids: join_all(bpe, [np.frombuffer(x, dtype="<u4") for x in ids]).tobytes())

    docs = docs.drop("token_ids")
    names = docs.columns
    length = F.length(text_of("text"))
    short = docs.where(length <= piece_chars).withColumn("token_ids", encode_text(text_of("text")))

    starts = F.sequence(F.lit(1), length, F.lit(piece_chars))
    cut = F.transform(starts, lambda start: F.substring("text", start, F.lit(piece_chars)))
    pieces = (
        docs.where(length > piece_chars)
        .select(F.struct(*names).alias("doc"), F.monotonically_increasing_id().alias("row"), cut.alias("pieces"))
        .select("doc", "row", F.posexplode("pieces").alias("part", "piece"))
        .select(F.when(F.col("part") == 0, F.col("doc")).alias("doc"), "row", "part", "piece")
        .repartition("row", "part")
        .select("doc", "row", F.struct("part", encode_text("piece").alias("ids")).alias("encoded"))
    )
    whole = pieces.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"), F.sort_array(F.collect_list("encoded")).alias("encoded")
    )
    return short.unionByName(whole.select("doc.*", join_pieces("encoded.ids").alias("token_ids")))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds decoded: the text that token_ids stand for, special tokens included."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.pandas_udf("string")
    def decode_ids(ids: pd.Series) -> pd.Series:
        bpe = codec(vocabulary.value)
        return ids.map(lambda x: bpe.decode(np.frombuffer(x, dtype="<u4")).decode("utf-8", "replace"))

    return encoded.withColumn("decoded", decode_ids("token_ids"))
