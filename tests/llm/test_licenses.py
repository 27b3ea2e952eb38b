"""License notices with changed words, and against a scan of every place."""

from __future__ import annotations

import random
import re

from spikelake.llm import licenses


def words_of(text):
    return re.findall("[a-z0-9]+", text.lower())


def shingles_of(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def licenses_in(text):
    """Licenses whose notice has enough shingles in some stretch of its own length, the fullest one at each place."""
    words = words_of(text)
    there, matches, whole = shingles_of(words), [], set()
    for name, notices in licenses.NOTICES.items():
        for notice in map(words_of, notices):
            wanted = shingles_of(notice)
            if len(wanted) < licenses.STEP:
                whole |= {name for i in range(len(words)) if words[i : i + len(notice)] == notice}
                continue
            for i in range(len(there)):
                found = len(set(wanted) & set(there[i : i + len(wanted)]))
                if found >= licenses.needed(len(set(wanted))):
                    matches.append((i, i + len(notice), name, found / len(set(wanted))))
    best = {m[2] for m in matches if not any(o[0] < m[1] and m[0] < o[1] and o[2] != m[2] and o[3] > m[3] for o in matches)}
    return best | whole


def found_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return [{m.license for m in r.licenses} for r in licenses.find(docs).orderBy("doc_id").collect()]


def test_any_one_word_of_a_notice_may_differ(spark):
    texts, expected = [], []
    for name in ("MIT", "BSD", "Apache-2.0", "ISC", "Zlib", "BSL-1.0"):
        words = words_of(licenses.NOTICES[name][-1])
        for i in range(len(words)):
            # made-up texts, in which the notice begins at another word each time
            before = [f"before{k}" for k in range(i % 7)]
            texts.append(" ".join([*before, *words[:i], "changed", *words[i + 1 :], "and", "more", "behind", "it"]))
            expected.append({name})
    assert found_in(spark, texts) == expected


def test_licenses_equal_a_scan_of_every_place(spark):
    rng = random.Random(3)
    notices = [n for texts in licenses.NOTICES.values() for n in texts]
    vocabulary = sorted({w for n in notices for w in words_of(n)})
    texts = []
    for _ in range(120):  # made-up texts from the words of the notices, with whole, cut and edited notices between them
        parts = []
        for _ in range(rng.randrange(4)):
            notice = rng.choice(notices).split()
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                notice[rng.randrange(len(notice))] = rng.choice(vocabulary)
            parts += [*rng.choices(vocabulary, k=rng.randrange(30, 90)), *notice[rng.choice([0, 0, 4]) :]]
        texts.append(" ".join([*parts, *rng.choices(vocabulary, k=30)]))
    expected = [licenses_in(t) for t in texts]
    assert sum(map(len, expected)) > 50
    assert found_in(spark, texts) == expected


def test_versions_and_relatives_are_told_apart(spark):
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
    texts = [f"This file is free: {licenses.NOTICES[n][-1]}, as you like." for n in names]
    assert found_in(spark, [*texts, "Permission is hereby denied", "", None]) == [*({n} for n in names), set(), set(), set()]
