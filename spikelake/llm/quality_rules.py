"""Quality rules: fixed limits on a document's counts, and an isolation forest over them.

The rules reject a document outright when it is too short or repeats itself.
The rest are judged by an isolation forest: trees of random splits, in which a
document with unusual counts ends up alone after few splits. The forest grows
from a bounded sample of the rows labelled good. Splits are drawn over the
whole range a statistic can take, so a region no good document lies in is cut
off early. The score above which a document counts as an anomaly is calibrated
on every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import written
from spikelake.llm.text_stats import Measures, measures

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FEATURE_TOP = {"root of symbols per word": 2.0, "letters per word": 16.0, "repeated words": 1.0, "repeated lines": 1.0}
"""What the forest looks at, each from 0 to its top."""


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def features(counts: pd.DataFrame) -> np.ndarray:
    """Counts per word, so that a document's length alone makes it no anomaly."""
    words = np.maximum(counts["n_words"].to_numpy(dtype=float), 1)
    columns = (
        np.sqrt(counts["n_symbols"] / words),
        counts["word_chars"] / words,
        counts["n_repeat_words"] / words,
        counts["n_dup_lines"] / words,
    )
    return np.minimum(np.column_stack(columns), list(FEATURE_TOP.values()))


def expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of n points."""
    n = np.asarray(n, dtype=float)
    big = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(big - 1) + np.euler_gamma) - 2 * (big - 1) / big)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: node i of a tree sends x to 2i+1 if x[feature] < cut, else to 2i+2."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    """Path length at a leaf, -1 at an inner node."""
    scale: float

    @classmethod
    def grow(
        cls, points: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 128, sample: int = 256, seed: int = 7
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(sample)))
        shape = (trees, 2 ** (depth + 1) - 1)
        feature, cut, path = np.zeros(shape, np.int64), np.zeros(shape), np.full(shape, -1.0)
        usable = np.flatnonzero(high > low)
        for t in range(trees):
            chosen = points[rng.permutation(len(points))[:sample]]
            open_nodes = [(0, 0, chosen, low.copy(), high.copy())]
            while open_nodes:
                node, level, inside, lo, hi = open_nodes.pop()
                if len(inside) < 2 or level == depth or not len(usable):
                    path[t, node] = level + expected_path(len(inside))
                    continue
                f = rng.choice(usable)
                c = rng.uniform(lo[f], hi[f])
                feature[t, node], cut[t, node] = f, c
                left, right = hi.copy(), lo.copy()
                left[f] = right[f] = c
                below = inside[:, f] < c
                open_nodes += [(2 * node + 1, level + 1, inside[below], lo, left)]
                open_nodes += [(2 * node + 2, level + 1, inside[~below], right, hi)]
        return cls(feature, cut, path, float(expected_path(min(sample, max(2, len(points))))))

    def score(self, points: np.ndarray) -> np.ndarray:
        """0 to 1; the higher, the sooner random splits isolate the point."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(points), np.int64)
            while (inner := path[node] < 0).any():
                right = points[rows, feature[node]] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2 ** (-total / len(self.path) / max(self.scale, 1e-9))


@dataclass(frozen=True)
class QualityRules:
    """The fitted forest and the score from which a document is an anomaly."""

    forest: IsolationForest | None
    threshold: float

    def anomaly(self, counts: Column) -> Column:
        """Anomaly score of a struct of counts; 0 throughout if nothing was fitted."""
        forest = self.forest

        @F.pandas_udf("double")
        def score(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(forest.score(features(batch)) if len(batch) else [], dtype=float)

        return score(counts) if forest else F.lit(0.0)


def counted(docs: DataFrame) -> DataFrame:
    """doc_id and counts of every document, written once."""
    return written(docs.select("doc_id", measures("text").alias("counts")).select("doc_id", "counts.*"), "counts")


def fit(counts: DataFrame, labels: DataFrame, sample_rows: int = 20_000, miss_cost: float = 20.0) -> QualityRules:
    """Fit the forest and its threshold from labelled rows.

    The forest sees at most `sample_rows` rows labelled 1, picked by a hash of
    doc_id. The threshold weighs all labelled rows that pass the fixed limits,
    through a histogram of their scores: wrongly rejecting a good document
    costs `miss_cost` times as much as keeping a bad one. Without a labelled
    row of either kind, no document counts as an anomaly.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    rows = counts.join(known, "doc_id").where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    rows = written(rows, "labelled-counts")
    good = rows.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    points = features(good.select(*Measures._fields).toPandas())
    if not len(points) or rows.where("label = 0").isEmpty():
        return QualityRules(None, 1.0)
    high = np.array(list(FEATURE_TOP.values()))
    rules = QualityRules(IsolationForest.grow(points, np.zeros_like(high), high), 1.0)
    step = F.floor(rules.anomaly(F.struct(*Measures._fields)) * 1000).alias("step")
    table = rows.select("label", step).groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("n")).toPandas()
    good_at, bad_at = np.zeros(1002), np.zeros(1002)
    np.add.at(good_at, table["step"].to_numpy(int), table["good"].to_numpy(float))
    np.add.at(bad_at, table["step"].to_numpy(int), (table["n"] - table["good"]).to_numpy(float))
    rejected_good = good_at[::-1].cumsum()[::-1]
    kept_bad = bad_at.cumsum() - bad_at
    cost = miss_cost * rejected_good + kept_bad
    best = np.flatnonzero(cost == cost.min())
    first = best[0]
    last = first + np.argmax(np.diff(np.append(best, -1)) != 1)  # the middle of the first stretch of equal cost
    return QualityRules(rules.forest, (first + last + 1) // 2 / 1000)


def judge(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Adds base_failed, anomaly (score) and kept to rows of counts."""
    fails = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    scored = counts.withColumn("anomaly", rules.anomaly(F.struct(*Measures._fields)))
    return scored.withColumn("base_failed", fails).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < rules.threshold)
    )


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed and kept.

    Nulls and empty texts have no words and fail the fixed limits. Repeated
    rows are judged alike, each on its own. An empty table gives no rows.
    """
    counts = counted(docs)
    return judge(counts, fit(counts, labels)).select(
        "doc_id", *Measures._fields, "base_failed", "kept", F.round("anomaly", 4).alias("anomaly")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    rules = fit(counted(docs), labels)
    names = docs.columns
    seen = docs.select(F.struct(*names).alias("doc"), measures("text").alias("counts"))
    judged = judge(seen.select("doc", "counts.*"), rules)
    return judged.where("kept").select("doc.*")
