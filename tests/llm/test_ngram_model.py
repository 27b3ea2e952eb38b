"""The language model against one counted with dictionaries, and as a probability distribution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spikelake.llm import ngram_model

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


def probability(texts):
    """p(word | word before) by interpolated modified Kneser-Ney, from dictionaries."""
    pairs = Counter(p for t in texts for p in zip(tokens(t), tokens(t)[1:], strict=False))
    context, before = Counter(), Counter(w for _, w in pairs)
    for (u, _), n in pairs.items():
        context[u] += n

    def off(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        return ngram_model.discounts(n)

    d2, d1 = off(pairs), off(before)
    spare = sum(d1[min(c, 3)] for c in before.values()) / len(pairs)

    def p(u, w):
        alone = (before[w] - d1[min(before[w], 3)]) / len(pairs) + spare / (len(before) + 1)
        if not context[u]:
            return alone
        backing = sum(d2[min(n, 3)] for (v, _), n in pairs.items() if v == u) / context[u]
        return (pairs[u, w] - d2[min(pairs[u, w], 3)]) / context[u] + backing * alone

    return p, before


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(3000)]
    return [" ".join(words[i : i + 30]) + ("\n\tÉcole ÉCOLE The the" if i % 90 == 0 else "") for i in range(0, 3000, 30)] + ["", None, "\x0b \r", "x" * 5000, "once"]


def test_scores_equal_a_model_of_dictionaries(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_model, "CHUNK_CHARS", 1000)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    model = ngram_model.train(docs.where("doc_id % 3 != 0"))
    trained = [t for i, t in enumerate(texts) if i % 3]
    p, _ = probability(trained)
    counts = Counter(w for t in trained for w in tokens(t)[1:])
    total = sum(counts.values())
    rows = ngram_model.scores(docs.unionByName(docs.limit(3)), model).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own) - 1, sum(w in counts for w in own[1:]), total)
        assert row.score == pytest.approx(sum(math.log10(p(u, w)) for u, w in zip(own, own[1:], strict=False)), abs=1e-6)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own[1:]), abs=1e-6)


def test_probabilities_of_all_words_add_up_to_one(spark, texts):
    model = ngram_model.train(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    words = sorted({w for t in texts for w in tokens(t)[1:-1]})
    ends = [ngram_model.START, ngram_model.END]
    for context in ("w1", "w2", "never seen"):
        before = ngram_model.token_hashes([context])[1]
        after = [*ngram_model.token_hashes([" ".join([*words, "unknown word".split()[0]])])[1:-1], ends[1]]
        total = sum(ngram_model.probabilities(model, np.array([before, w], dtype=np.uint64))[1][0] for w in after)
        assert total == pytest.approx(1, abs=1e-9)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    row = ngram_model.scores(docs, ngram_model.train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
