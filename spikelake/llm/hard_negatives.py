"""Hard negatives by angular triangle filtering.

For every vector its norm and its angles to a few reference directions are
stored. The angle between two vectors is at least the difference of their
angles to a reference and at most their sum, so each reference narrows the
interval of their cosine. Times both norms, and widened by more than rounding
can shift it, the interval bounds the integer score. Only vectors whose interval
reaches into the window that is asked for are scored.

Anchors and vectors meet in blocks of bounded size, dealt out by a hash of their
ids, so neither a common label nor a common vector makes a block large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelake.llm.corpus import written

REFERENCES = 12
BLOCK = 8192
"""Vectors, and anchors, that meet in one task on average."""

SCALE = 256
"""A component x counts as the integer floor(SCALE * x)."""

LONGEST = 2.0**31
"""Vectors from this norm on take no part, as their scores may exceed 64 bits."""

ANGLE_SLACK = 1e-6
SCORE_SLACK = 1e-9
"""More than rounding shifts an angle, and a score as a part of the product of norms."""

ROWS = "vec_id long, label string, vector binary, norm double, angles binary"


# ---------------------------------------------------------- stored vectors


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, np.int32) for v in vectors]
    out = np.zeros((len(rows), max([width, *map(len, rows)])), dtype=np.int64)
    for row, values in zip(out, rows, strict=True):
        row[: len(values)] = values
    return out


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every vector to every direction; a right angle where one has no length."""
    a, b = vectors.astype(float), directions.astype(float)
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    norms = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip((a @ b.T) / np.where(norms, norms, 1), -1, 1))


def _quantised(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in rows:
        whole = [np.floor(SCALE * np.asarray(v, dtype=float)) for v in part["embedding"]]
        norms = np.array([np.linalg.norm(v) for v in whole])
        fit = norms < LONGEST  # false for a component that is no finite number, too
        part = part[fit]
        vectors = [v.astype(np.int32).tobytes() for v, ok in zip(whole, fit, strict=True) if ok]
        yield pd.DataFrame({"vec_id": part["vec_id"], "label": part["label"], "vector": vectors, "norm": norms[fit], "angles": b""})


def stored(vectors: DataFrame) -> DataFrame:
    """Integer vectors with norm and angles, one for each vec_id, written once.

    Rows without vec_id, label or vector, or with a component that is null or
    not finite, are left out. Of rows that share a vec_id the first by label and
    vector stays.
    """
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = rows.where("vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null)")
    numbers = written(whole.mapInPandas(_quantised, ROWS), "vectors")
    one = numbers.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "norm")).alias("v")).select("vec_id", "v.*")
    drawn = one.where("norm > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).toPandas()
    directions = _matrix(drawn["vector"])

    @F.pandas_udf("binary")
    def angles_of(vector: pd.Series) -> pd.Series:
        return pd.Series([a.tobytes() for a in angles(_matrix(vector), directions)], dtype=object)

    return written(one.withColumn("angles", angles_of("vector")), "angles")


# ---------------------------------------------------------- scores in bounds


class Block:
    """Vectors of one task, with what bounds their scores."""

    def __init__(self, rows: pd.DataFrame, width: int):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], width)
        self.norms = rows["norm"].to_numpy()
        self.angles = np.stack([np.frombuffer(a) for a in rows["angles"]], axis=1)

    def bounds(self, norm: float, to_references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each vector with an anchor, by their angles."""
        if not len(to_references):
            return np.zeros(len(self.ids)), np.zeros(len(self.ids))
        sums = self.angles + to_references[:, None]
        near = np.abs(self.angles - to_references[:, None]).max(axis=0) - ANGLE_SLACK
        far = np.minimum(sums, 2 * np.pi - sums).min(axis=0) + ANGLE_SLACK
        product = self.norms * norm
        slack = product * SCORE_SLACK + 1
        return product * np.cos(np.minimum(far, np.pi)) - slack, product * np.cos(np.maximum(near, 0)) + slack

    def first(self, chosen: np.ndarray, scores: np.ndarray, n: int) -> list[tuple[int, int]]:
        """The n best of the chosen vectors: id and score, ties by smaller id."""
        best = np.lexsort((self.ids[chosen], -scores))[:n]
        return list(zip(self.ids[chosen][best].tolist(), scores[best].tolist(), strict=True))


def best_alike(block: Block, anchor, vector: np.ndarray, to_references: np.ndarray, n: int) -> list[tuple]:
    """The anchor's n best vectors of its own label in the block."""
    least, most = block.bounds(anchor.norm, to_references)
    alike = np.flatnonzero((block.labels == anchor.label) & (block.ids != anchor.vec_id))
    if len(alike) > n:
        alike = alike[most[alike] >= np.partition(least[alike], -n)[-n]]
    return [(anchor.vec_id, *hit) for hit in block.first(alike, block.vectors[alike] @ vector, n)]


def best_unlike(block: Block, anchor, vector: np.ndarray, to_references: np.ndarray, n: int, low: int, high: int) -> list[tuple]:
    """For each positive of the anchor, the n best vectors of other labels in the window below its score."""
    least, most = block.bounds(anchor.norm, to_references)
    windows = [(p["id"], p["score"]) for p in anchor.positives if low * p["score"] <= high * p["score"]]
    unlike = block.labels != anchor.label
    reached = np.zeros(len(unlike), dtype=bool)
    for _, score in windows:
        reached |= (100 * most >= low * score) & (100 * least <= high * score)
    chosen = np.flatnonzero(reached & unlike)
    scores = block.vectors[chosen] @ vector
    found = []
    for positive, score in windows:
        fits = (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
        found += [(anchor.vec_id, positive, score, *hit) for hit in block.first(chosen[fits], scores[fits], n)]
    return found


def _in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """search(block, anchor, vector, angles) for all anchors against all rows."""

    def blocks(df: DataFrame) -> int:
        return max(1, -(-df.count() // BLOCK))

    n_anchors, n_rows = blocks(anchors), blocks(rows)

    def dealt(df: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0])
        return df.select("*", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1])).groupBy("anchor_block", "row_block")

    def meet(anchor_rows: pd.DataFrame, block_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchor_rows) and len(block_rows):
            width = max(max(map(len, r["vector"])) for r in (anchor_rows, block_rows)) // 4
            block = Block(block_rows, width)
            for anchor, vector in zip(anchor_rows.itertuples(), _matrix(anchor_rows["vector"], width), strict=True):
                found += search(block, anchor, vector, np.frombuffer(anchor.angles))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    sides = dealt(anchors, n_anchors, n_rows, ["anchor_block", "row_block"]), dealt(rows, n_rows, n_anchors, ["row_block", "anchor_block"])
    return sides[0].cogroup(sides[1]).applyInPandas(meet, schema)


def _ranked(found: DataFrame, keys: list[str], vec_id: str, score: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    `vectors` has vec_id, label and embedding; `is_anchor` picks anchors by
    vec_id. An anchor's positives are the vectors of its label with the highest
    integer inner products. Their negatives are the best vectors of other labels
    whose score lies between low and high per cent of the positive's. Ties go to
    the smaller vec_id. Anchors without positives, and positives without
    negatives, give no rows. See `stored` for rows that take no part; vectors of
    different lengths are compared as if the shorter went on with zeros.
    """
    rows = stored(vectors)
    anchors = rows.where(is_anchor)
    alike = _in_blocks(anchors, rows, lambda *a: best_alike(*a, positives), "anchor_id long, id long, score long")
    chosen = _ranked(alike, ["anchor_id"], "id", "score", positives).groupBy(F.col("anchor_id").alias("vec_id"))
    with_positives = written(anchors.join(chosen.agg(F.collect_list(F.struct("id", "score")).alias("positives")), "vec_id"), "anchors")
    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    unlike = _in_blocks(with_positives, rows, lambda *a: best_unlike(*a, negatives, low, high), columns)
    ranked = _ranked(unlike, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
