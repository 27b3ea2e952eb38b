"""Language-model scores of texts: an interpolated modified Kneser-Ney bigram model.

Words and pairs of neighbouring words are counted in Spark. Every count lands,
by a hash of what is counted, in one of many shards: a sorted array of keys and
an array of counts beside it, as files in the session's shared folder. Workers
map these files into memory and search them for the tokens of their texts, so
the model may be larger than any machine's memory, and no part of it passes
through the driver but a few totals of each shard.

Tokens are words without regard to the case of A-Z, then one end mark. The
first word of a text follows a start mark, which is no token itself.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import text_of
from spikelake.llm.shingles import BASE, INVERSE, _powers, mixed
from spikelake.plans.staging import new_run_folder

CHUNK_CHARS = 2_000_000
"""Characters of text that a worker turns into tokens at a time; a longer text is one chunk."""

COUNTED_TOKENS = 4_000_000
"""Tokens that a worker counts before it passes the counts on."""

DEALT = "shard int, keys binary, counts binary"
MERGED = "shard int, n_keys long, total long, once long, twice long, thrice long, four_times long"


# ------------------------------------------------------------------- tokens


def token_hashes(texts: Iterable[str | None]) -> np.ndarray:
    """Hashes of the start mark, the words and the end mark of each text, in order."""
    marked = (b"\xfe %b \xff " % (t or "").encode("utf-8", "replace").lower() for t in texts)  # bytes that no UTF-8 text has
    data = np.frombuffer(b"".join(marked), dtype=np.uint8)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, len(data).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(BASE, size)[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts])


START, END = token_hashes([""])


def chunks(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Token hashes of the texts, some texts at a time."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text or "")
        if chars >= CHUNK_CHARS:
            yield token_hashes(held)
            held, chars = [], 0
    if held:
        yield token_hashes(held)


# ------------------------------------------------------- shards of key counts


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; it rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, first bytes first, which a shuffle compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def dealt(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pd.DataFrame:
    """Sorted keys and their counts as one row for each shard."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    return pd.DataFrame(
        {
            "shard": np.array([shard[g[0]] for g in groups], dtype=np.int32),
            "keys": [_packed(keys[g]) for g in groups],
            "counts": [_small(counts[g]).tobytes() for g in groups],
        }
    )


def _file(folder: str, table: str, part: str, shard: int) -> str:
    return f"{folder}/{table}-{shard}.{part}.npy"


def _save(path: str, values: np.ndarray) -> None:
    """Writes an array under its final name at once, so that a repeated task does no harm."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(f"{path}.{uuid.uuid4().hex}", "wb") as out:
        np.save(out, values)
    os.replace(out.name, path)


@functools.lru_cache(maxsize=4096)
def _mapped(folder: str, table: str, part: str, shard: int) -> np.ndarray:
    """An array of a shard, mapped into memory; empty if nothing fell into the shard."""
    path = _file(folder, table, part, shard)
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.empty(0, dtype=np.uint64)


def merged(rows: DataFrame, folder: str, table: str, kinds: int = 1) -> pd.DataFrame:
    """Adds up the counts of each key and writes every shard's arrays; returns totals of the shards.

    Where keys hold one of several kinds in their lowest bits, the totals are of kind 0.
    """

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([_unpacked(k) for k in parts["keys"]])
        counts = np.concatenate([np.frombuffer(c, f"u{len(c) * 8 // len(k)}").astype(np.int64) for k, c in zip(parts["keys"], parts["counts"], strict=True)])
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=~keys[0]))
        keys, counts = keys[firsts], np.add.reduceat(counts[order], firsts)
        shard = int(key[0])
        _save(_file(folder, table, "keys", shard), keys)
        _save(_file(folder, table, "counts", shard), _small(counts))
        of_kind = counts[keys % np.uint64(kinds) == 0]
        times = [int((of_kind == n).sum()) for n in (1, 2, 3, 4)]
        return pd.DataFrame([[shard, len(keys), int(of_kind.sum()), *times]], columns=[c.split()[0] for c in MERGED.split(", ")])

    return rows.groupBy("shard").applyInPandas(merge, MERGED).toPandas()


def found(folder: str, table: str, keys: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and position in its shard of every key; 0 and -1 for a key that was never counted."""
    counts, places = np.zeros(len(keys), dtype=np.int64), np.full(len(keys), -1, dtype=np.int64)
    order = np.lexsort((keys, shard))
    for group in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
        known = _mapped(folder, table, "keys", int(shard[group[0]]))
        if len(known):
            at = np.minimum(np.searchsorted(known, keys[group]), len(known) - 1)
            hit = known[at] == keys[group]
            places[group[hit]] = at[hit]
            counts[group[hit]] = _mapped(folder, table, "counts", int(shard[group[0]]))[at[hit]]
    return counts, places


# -------------------------------------------------------------------- model


def discounts(times: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many keys were counted 1, 2, 3 and 4 times."""
    if all(times):
        y = times[0] / (times[0] + 2 * times[1])
        off = np.array([0, *(k - (k + 1) * y * times[k] / times[k - 1] for k in (1, 2, 3))])
        if (off >= 0).all():
            return off
    return np.array([0, 0.5, 1, 1.5])  # the usual values where a corpus is too small to tell


@dataclass(frozen=True)
class Model:
    folder: str
    shards: int
    offsets: np.ndarray
    """The number of a shard's first word; words are numbered in the order of their hashes."""
    tokens: int
    words: int
    """Distinct tokens."""
    pairs: int
    """Distinct pairs."""
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float
    """Share of the word model's probability that all words, known or not, share evenly."""


def word_numbers(folder: str, shards: int, offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and number of each word; 0 and -1 for an unknown one."""
    shard = _shard(hashes, shards)
    counts, places = found(folder, "words", hashes, shard)
    return counts, np.where(places < 0, -1, places + offsets[shard.astype(np.int64)])


def _pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)


def _counted(arrays: Iterable[np.ndarray], shard_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Counts of equal keys, dealt out after every few million keys."""
    held: list[np.ndarray] = []
    for keys in arrays:
        held.append(keys)
        if sum(map(len, held)) >= COUNTED_TOKENS:
            distinct, counts = np.unique(np.concatenate(held), return_counts=True)
            yield dealt(distinct, counts, shard_of(distinct))
            held = []
    if held:
        distinct, counts = np.unique(np.concatenate(held), return_counts=True)
        yield dealt(distinct, counts, shard_of(distinct))


def train(docs: DataFrame) -> Model:
    """Counts the words and pairs of every text of `docs` (column text; null counts as empty).

    The checkpoint folder has to be one that workers can open as files, such as
    a mounted one. There may be 2**32 distinct words.
    """
    spark = docs.sparkSession
    place = urlparse(new_run_folder(spark, "ngram-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files of {place.scheme}: name a mounted checkpoint folder")
    folder, shards = place.path, int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(text_of("text").alias("text"))

    def count_words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counted((c for p in parts for c in chunks(p["text"])), lambda keys: _shard(keys, shards))

    words = merged(texts.mapInPandas(count_words, DEALT), folder, "words")
    sizes = np.zeros(shards + 1, dtype=np.int64)
    sizes[words["shard"] + 1] = words["n_keys"]
    offsets = np.cumsum(sizes)
    if offsets[-1] >= 2**32:
        raise ValueError(f"{offsets[-1]} distinct words are more than the model can number")

    def pairs_of(hashes: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(hashes, return_inverse=True)
        numbers = word_numbers(folder, shards, offsets, distinct)[1][inverse]
        return _pairs(numbers[:-1], numbers[1:])[hashes[1:] != START]

    def count_pairs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counted((pairs_of(c) for p in parts for c in chunks(p["text"])), lambda keys: _shard(mixed(keys), shards))

    pairs = merged(texts.mapInPandas(count_pairs, DEALT), folder, "pairs")

    def count_neighbours(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Kind 0 of a word: distinct words before it; kinds 1 to 3: distinct words after it, by the pair's count."""
        for shard in (int(s) for p in parts for s in p["id"]):
            keys, counts = (np.asarray(_mapped(folder, "pairs", part, shard)) for part in ("keys", "counts"))
            after = (keys & np.uint64(2**32 - 1)) << np.uint64(2)
            before = ((keys >> np.uint64(32)) << np.uint64(2)) | np.minimum(counts, 3).astype(np.uint64)
            yield from _counted([np.concatenate([after, before])], lambda k: np.searchsorted(offsets, k >> np.uint64(2), "right") - 1)

    near = merged(spark.range(0, shards, 1, shards).mapInPandas(count_neighbours, DEALT), folder, "neighbours", kinds=4)
    start_counts, _ = word_numbers(folder, shards, offsets, np.array([START]))
    n_words, n_pairs = max(0, int(offsets[-1]) - 1), int(pairs["n_keys"].sum())
    times = [int(near[c].sum()) for c in ("once", "twice", "thrice", "four_times")]
    off = discounts(times)
    taken = off[1] * times[0] + off[2] * times[1] + off[3] * (n_words - times[0] - times[1])
    return Model(
        folder, shards, offsets, int(words["total"].sum() - start_counts[0]), n_words, n_pairs,
        discounts([int(pairs[c].sum()) for c in ("once", "twice", "thrice", "four_times")]), off, taken / n_pairs if n_pairs else 1.0,
    )


def probabilities(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count and probability of every token after the first, given the one before it."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    counts, numbers = word_numbers(model.folder, model.shards, model.offsets, distinct)
    keys = np.maximum(numbers, 0).astype(np.uint64) << np.uint64(2)
    shard = np.searchsorted(model.offsets, np.maximum(numbers, 0), "right") - 1
    near = [np.where(numbers < 0, 0, found(model.folder, "neighbours", keys | np.uint64(k), shard)[0]) for k in range(4)]
    alone = (near[0] - model.word_discounts[np.minimum(near[0], 3)]) / max(1, model.pairs) + model.unseen / (model.words + 1)
    backing = np.where(counts > 0, sum(d * n for d, n in zip(model.pair_discounts[1:], near[1:], strict=True)) / np.maximum(counts, 1), 1)
    before, after = inverse[:-1], inverse[1:]
    pairs = _pairs(np.maximum(numbers, 0)[before], np.maximum(numbers, 0)[after])
    both = found(model.folder, "pairs", pairs, _shard(mixed(pairs), model.shards))[0]
    both[(numbers[before] < 0) | (numbers[after] < 0)] = 0
    seen = (both - model.pair_discounts[np.minimum(both, 3)]) / np.maximum(counts[before], 1)
    return counts[after], seen + backing[before] * alone[after]


def score_texts(model: Model, texts: Iterable[str | None]) -> pd.DataFrame:
    """n_tokens, n_known, base_score and score of each text."""
    out = []
    for hashes in chunks(texts):
        counts, p = probabilities(model, hashes)
        starts = np.flatnonzero(hashes == START)
        token = hashes[1:] != START
        base = np.log10((counts + 1) / (model.tokens + model.words + 1))
        columns = (token, token & (counts > 0), np.where(token, base, 0), np.log10(np.where(token, p, 1)))
        out.append(np.stack([np.add.reduceat(c.astype(float), starts) for c in columns], axis=1))
    return pd.DataFrame(np.concatenate(out) if out else np.empty((0, 4)), columns=["n_tokens", "n_known", "base_score", "score"]).astype(
        {"n_tokens": "int64", "n_known": "int64"}
    )


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """Adds n_tokens, n_known, train_tokens, base_score, score and perplexity to every row of `docs`.

    n_known counts the tokens that the training texts have. score is the log10
    probability of the whole text by the model, base_score that by word counts
    alone, each plus one. A null text counts as empty and consists of the end
    mark. Repeated rows are scored alike; columns of these names are replaced.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return score_texts(model, texts)

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
    scored = docs.select(*(c for c in docs.columns if c not in added), score(text_of("text")).alias("_scores"))
    return scored.select(
        *(c for c in scored.columns if c != "_scores"),
        "_scores.n_tokens",
        "_scores.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "_scores.base_score",
        "_scores.score",
        F.pow(F.lit(10.0), -F.col("_scores.score") / F.col("_scores.n_tokens")).alias("perplexity"),
    )
