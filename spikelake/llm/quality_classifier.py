"""Quality classifier: histogram gradient-boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents and flattened
into arrays, so that scoring a batch of documents is a few numpy steps per
tree level. Every document is scored over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelake.llm.text_stats import measure

BINS = 64
THRESHOLD = 0.3
"""Score from which a document is predicted to be good."""


def describe(text: str | None) -> list[float]:
    """The statistics of one text that the trees split on; a null counts as the empty text."""
    text = text or ""
    m = measure(text)
    words, chars = max(m.n_words, 1), max(m.word_chars, 1)
    tokens = text.split()
    return [
        np.log1p(m.n_words),
        m.word_chars / words,
        m.n_symbols / words,
        m.n_dup_lines / (text.count("\n") + 1),
        m.n_repeat_words / words,
        len(set(tokens)) / max(len(tokens), 1),
        sum(a == b for a, b in zip(tokens, tokens[1:], strict=False)) / words,
        sum(map(text.count, "!?")) / words,
        sum(map(text.count, ".,;:")) / words,
        sum(map(text.count, "0123456789")) / chars,
        sum(map(str.isupper, tokens)) / words,
        text.count("\n") / words,
    ]


def described(texts: pd.Series) -> np.ndarray:
    return np.array([describe(t) for t in texts], dtype=float)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees as arrays [tree, node]; the last level of `value` holds the leaves."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 5.0
    ) -> BoostedTrees:
        """Newton boosting of the logistic loss; `smooth` shrinks leaves that hold few rows. No rows give no trees."""
        if not len(y):
            return cls(np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)), 0.0)
        mean = (y.sum() + 1) / (len(y) + 2)
        start = float(np.log(mean / (1 - mean)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)])
        inner = 2**depth - 1
        feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        value, margin = np.zeros((trees, 2**depth)), np.full(len(y), start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                split_bin = np.full(width, BINS)
                for f, e in enumerate(edges):
                    cell = node * BINS + binned[:, f]
                    g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS).cumsum(1)
                    h = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                    gain = gain[:, : len(e)]
                    if not gain.size:
                        continue
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best
                    best = np.where(better, gain[np.arange(width), at], best)
                    split_bin = np.where(better, at, split_bin)
                    feature[t, first : first + width][better] = f
                    cut[t, first : first + width][better] = e[at[better]]
                own = feature[t, first + node]
                node = 2 * node + (binned[np.arange(len(y)), own] > split_bin[node])
            g, h = (np.bincount(node, v, 2**depth) for v in (gradient, weight))
            value[t] = rate * g / (h + smooth)
            margin += value[t][node]
        return cls(feature, cut, value, start)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = self.value.shape[1].bit_length() - 1
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] >= cut[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never trained on (nor is one without an id)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> BoostedTrees:
    """Train on at most `sample_rows` labelled documents that are not held out.

    The sample is picked by a hash of doc_id, so its size has a fixed bound and
    it can be sent to every task that reads the documents. Without any labelled
    document every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
    sample = known.agg(F.max("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    describe_all = F.pandas_udf(lambda texts: pd.Series(list(described(texts))), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", describe_all("text").alias("x"))
    table = rows.toPandas()
    table = table.loc[table["x"].map(tuple).sort_values(kind="stable").index]  # the order rows arrive in does not matter
    x = np.array(table["x"].tolist(), dtype=float)
    return BoostedTrees.fit(x, (table["label"].to_numpy() > 0).astype(float))


def scores(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Null and empty texts are scored like any other, repeated rows each on their
    own. An empty table gives no rows.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(described(texts)) if len(texts) else [], dtype=float)

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
