"""Hard negatives against a search that scores every vector."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from spikelake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def searched(rows, anchor_step, positives=5, negatives=5, low=80, high=100):
    """The same search without bounds, in plain Python."""
    vectors = {}
    for vec_id, embedding, label, _ in rows:
        if None not in (vec_id, label, embedding) and all(x is not None and math.isfinite(x) for x in embedding):
            vectors[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in embedding], label)

    def score(a, b):
        return sum(x * y for x, y in zip(vectors[a][0], vectors[b][0], strict=False))

    out = []
    for anchor in (v for v in vectors if v % anchor_step == 0):
        ranked = sorted((-score(anchor, v), v) for v in vectors if v != anchor)
        alike = [x for x in ranked if vectors[x[1]][1] == vectors[anchor][1]][:positives]
        for p_score, p in alike:
            fits = [x for x in ranked if vectors[x[1]][1] != vectors[anchor][1] and low * -p_score <= 100 * -x[0] <= high * -p_score]
            out += [(anchor, p, i + 1, n, -p_score, -n_score) for i, (n_score, n) in enumerate(fits[:negatives])]
    return sorted(out)


def mined(spark, rows, step):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % step == 0)
    return sorted(map(tuple, found.collect()))


def clustered(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 8))
    return [(i, (centres[i % 4] + rng.normal(size=8) * 0.4).tolist(), int(rng.integers(4)) if i % 3 else i % 4, None) for i in range(n)]


def test_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)  # several blocks on both sides
    rows = clustered(700, 1)
    result = mined(spark, rows, 5)
    assert result == searched(rows, 5)
    assert len(result) > 1000


def test_ties_and_odd_rows(spark):
    same = [(i, [0.5, 0.25], i % 2, None) for i in range(40)]
    odd = [
        (100, None, 1, None), (101, [None, 1.0], 1, None), (102, [math.nan, 1.0], 1, None), (103, [math.inf, 1.0], 0, None),
        (104, [0.5, 0.25], None, None), (None, [0.5, 0.25], 1, None), (110, [0.0, 0.0], 1, None), (120, [], 0, None),
        (130, [0.5, 0.25, 3.0], 1, None), (140, [-0.5, -0.25], 0, None),
    ]
    assert mined(spark, same + odd, 10) == searched(same + odd, 10)
    assert mined(spark, same + same, 10) == searched(same, 10)  # repeated rows count once
    assert mined(spark, [], 10) == []


def test_bounds_hold_every_score():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-(2**20), 2**20, size=(300, 6))
    vectors[10] = vectors[11]
    vectors[12] = -vectors[11]
    references = vectors[:5]
    to = hard_negatives.angles(vectors, references)
    block = hard_negatives.Block.__new__(hard_negatives.Block)
    block.ids, block.norms, block.angles = np.arange(300), np.linalg.norm(vectors, axis=1), to.T
    for a in range(300):
        least, most = block.bounds(block.norms[a], to[a])
        scores = vectors @ vectors[a]
        assert (least <= scores).all() and (scores <= most).all()
