"""Each corpus operator against a plain evaluation, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spikelake.llm import (
    bpe, exact_dedup, licenses, line_dedup, main_text, mixing, near_dedup, personal_data, quality_classifier, quality_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key int, size int"
WORDS = "the of and river stone light under seven quiet paper window morning table green letter".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty and blank texts, ties, repeated rows, a very long text, and columns with clashing names."""
    rng = random.Random(5)
    one = prose(rng, 80)
    texts = [one, one, f" {one}\n", None, "", " \n\t", "word", "a b c d", "x" * 70_000, prose(rng, 9_000), f"{prose(rng, 60)}\n" * 3]
    rows = [(i, t, None, "s" if i % 3 else None, 1, "r", i, None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, one, "en", None, None, None, None, None), (None,) * 8]


def labels(spark, n: int = 12):
    return spark.createDataFrame([(i, i % 2) for i in range(n)] + [(1, None), (None, 1)], "doc_id long, quality int")


OPERATORS = {
    "mixing": lambda docs, _: mixing.mix(docs),
    "mixed texts": lambda docs, _: mixing.mixed_texts(docs),
    "licenses": lambda docs, _: licenses.find(docs),
    "encoding": lambda docs, _: bpe.encode(docs, vocabulary()),
    "personal data": lambda docs, _: personal_data.find(docs),
    "exact copies": lambda docs, _: exact_dedup.deduplicate(docs),
    "lines": lambda docs, _: line_dedup.delete_repeated_lines(docs),
    "quality rules": quality_rules.verdicts,
    "near copies": lambda docs, _: near_dedup.link(docs),
    "scores": lambda docs, known: quality_classifier.scores(docs, quality_classifier.train(docs, known)),
}


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd_rows, name):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    result = OPERATORS[name](docs, labels(spark)).count()
    assert result == len(odd_rows) or name == "mixed texts"
    assert OPERATORS[name](docs.limit(0), labels(spark).limit(0)).count() == 0


def test_mix_meets_targets_and_takes_no_word_too_often(spark):
    rng = random.Random(1)
    docs = [(i, prose(rng, rng.randrange(0, 900)), "abc"[i % 3] if i % 50 else "tiny") for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix(frame).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        words = sum(p.n_words for p in r.pieces or [])
        assert words <= 3 * r["size"]
        taken[r.source] += words
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS for s in target)
    slots = [r.slot for r in mixing.mixed_texts(frame).select("slot").distinct().collect()]
    assert sorted(slots) == list(range(len(slots)))


def test_permutation_hits_every_number_once(spark):
    for n in (1, 2, 7, 100):
        at = mixing.permuted(F.col("id"), F.lit(n), F.lit("seed"))
        assert sorted(r[0] for r in spark.range(n).select(at).collect()) == list(range(n))


@pytest.mark.parametrize("piece", [40, 400])
def test_joined_pieces_equal_the_encoding_of_the_whole(piece):
    with open(vocabulary(), encoding="utf-8") as f:
        codec = bpe.codec(f.read())
    rng = random.Random(2)
    for unit in ("a", "ab", "1", " ", "\n ", "é", "😀", "don't ", "!'s", "<|endoftext|>", "word wörd 12 "):
        text = "".join(unit if rng.random() < 0.97 else rng.choice(" xé7") for _ in range(900))
        pieces = [codec.encode(text[i : i + piece]) for i in range(0, len(text), piece)]
        joined = bpe.join_all(codec, pieces)
        assert np.array_equal(joined, codec.encode(text)), unit
        assert codec.decode(joined).decode() == text


def test_encoding_equals_the_tokenizers_library(spark, odd_rows):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(vocabulary())
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    for r in bpe.decode(bpe.encode(docs, vocabulary(), piece_chars=5_000), vocabulary()).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == known.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_personal_data_equals_a_plain_search(spark):
    # addresses and numbers are made up for the test
    texts = [
        "a@b.c_x@d.e..y@z.w 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "x" * 9000 + "@" + "a." * 3000 + "b 4111 1111 1111 1111 +1 (555) 123-4567",
        "😀 mail a@b.co or 4111111111111112", "1 " * 5000, "9.9.9.9 " * 700, None, "",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find(docs).collect():
        want = {(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, r.text or "") if valid(k, m[0])}
        assert {(s.start, s.end, s.kind) for s in r.personal_data if s.kind in patterns} == want


def test_exact_copies_and_history(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    result = exact_dedup.deduplicate(docs)
    groups = defaultdict(list)
    for r in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    assert result.where("kept").count() == len(groups)
    for r in result.collect():
        same = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        best = min(same, key=lambda x: (-len(x[1] or ""), x[0] is None, x[0]))
        assert (r.keep_id, r.group_size) == (best[0], len(same))
    history = exact_dedup.winners(exact_dedup.digests(docs.where("doc_id < 3")))
    later = exact_dedup.deduplicate(docs.where("doc_id >= 3 or doc_id is null"), history)
    assert {r.keep_id for r in later.where("doc_id is null and not kept").collect()} == {2, 5}


def test_seeds_give_every_key_its_own_slot():
    rng = np.random.default_rng(0)
    groups = [rng.integers(0, 1 << 60, n) for n in (1, 2, 3, 4, 5, 6, 7, 8) * 4]
    for keys, seed in zip(groups, exact_dedup.find_seeds(groups), strict=True):
        assert seed >= 0 and len(set(keys % (exact_dedup.DIVISOR + seed) % len(keys))) == len(keys)


def test_repeated_runs_equal_every_stretch_with_an_earlier_copy(spark):
    rng = random.Random(3)
    lines = ["a b", "c", "d e f", "", "g h i j", "k"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(14)))) for i in range(60)] + [(98, "a b\n" * 9), (99, None)]
    want, seen = set(), {}
    for i, text in docs:
        worded = [(at, x) for at, x in enumerate((text or "").split("\n")) if x]
        for a in range(len(worded)):
            for b in range(a + 1, len(worded) + 1):
                if sum(len(x.split()) for _, x in worded[a:b]) >= 8:
                    doc, first = seen.setdefault(tuple(x for _, x in worded[a:b]), (i, a))
                    start = max(a, first + b - a) if doc == i else a
                    want |= {(i, at) for at, _ in worded[start:b]} if (doc, first) != (i, a) else set()
    got = line_dedup.repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), 8).collect()
    assert {(r.doc.doc_id, r.line) for r in got} == want


@pytest.mark.parametrize("least", [80, 85])
def test_near_copies_equal_all_pairs(spark, least):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(500)}" for _ in range(150)] for _ in range(4)]
    docs = []
    for i in range(160):  # edited copies around the threshold
        words = list(base[i % 4])
        for _ in range(rng.randrange(7)):
            words[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    docs += [(200, "Same few words"), (201, "same FEW words"), (202, ""), (203, None)]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in docs}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = near_dedup.link(spark.createDataFrame(docs, "doc_id long, text string"), least).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in got} == {i: (root(i), len(sets[i]), root(i) == i) for i in sets}


def test_pipeline_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(204)]
    edited = [f"new{i}" if i in (50, 90, 130, 170) else w for i, w in enumerate(words)]  # 180 of 220 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]
    assert near_dedup.keep_one(docs, 85).count() == 2


def test_quality_models_tell_symbols_from_prose(spark):
    rng = random.Random(6)
    junk = [" ".join(w + "###" for w in prose(rng, 60).split()) for _ in range(60)]
    # numbered words keep the prose from repeating itself
    good = [" ".join(f"{w}{i}" for i, w in enumerate(prose(rng, 60).split())) for _ in range(240)]
    docs = spark.createDataFrame(list(enumerate(junk + good)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i >= 60)) for i in range(300)], "doc_id long, quality int")
    verdicts = quality_rules.verdicts(docs, known).collect()
    assert all(r.kept == (r.doc_id >= 60) for r in verdicts)
    held_out = quality_classifier.scores(docs, quality_classifier.train(docs, known)).where("held_out").collect()
    right = sum(r.predicted == int(r.doc_id >= 60) for r in held_out)
    assert len(held_out) > 30 and right >= 0.95 * len(held_out)


def test_main_text_leaves_out_what_is_no_article(spark):
    # made-up pages without an article element: the template has to be learned
    page = (
        "<html><body><header>Site</header><div class='cookie-notice'>We use</div><div id=c><h1>T{0}</h1><p>Body {0} x<b>y</b><p>More &amp; {0}"
        "<aside>side</aside><div>Follow us today</div></div><div class=comments><p>nice</p></div><form>f</form></body></html>"
    )
    rows = [(i, f"https://h.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", "a < b &lt;c"), (8, "x", "a < b &lt;c")]
    texts = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: f"T{i} Body {i} xy More & {i}" for i in range(6)} | {7: "", 8: "a < b <c"}
    assert len(texts) == len(rows) and {r.page_id: r.text for r in texts} == want
