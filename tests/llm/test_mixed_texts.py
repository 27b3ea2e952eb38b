"""The texts of a mix keep the layout of their documents."""

from __future__ import annotations

from spikelake.llm import mixing


def test_pieces_together_are_the_whole_text(spark):
    # made-up code: numbered words tell where in the text a piece stands
    text = "\n  " + "".join(f"def f{i}(x):\n\n    return\tx{i}\r\n" for i in range(200))
    docs = spark.createDataFrame([(1, text, "code", len(text))], "doc_id long, text string, source string, n_chars long")
    rows = mixing.mixed_texts(docs).collect()
    pieces = sorted((r.text for r in rows), key=text.index)
    assert len(pieces) > 1 and "".join(pieces) == text
    assert all(r.n_chars == len(r.text) for r in rows)


def test_the_mix_does_not_depend_on_partitions(spark):
    rows = [(i, "word " * (i % 90), "abc"[i % 7 % 3], 0) for i in range(600)] + [(5, "word", None, 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    once, again = (sorted(map(str, mixing.mix(d).select("doc_id", "source", "pieces").collect())) for d in (docs.coalesce(1), docs.repartition(7, "text")))
    assert once == again


def test_sources_come_near_targets_by_weight(spark):
    """Sources a, b, c and null weigh 5, 2, 1 and 5; c's share exceeds three times its words, so the others get more."""
    sizes = {"a": 9000, "b": 9000, "c": 300, None: 9000}
    rows = [(i, "word " * 100, source, 0) for source, size in sizes.items() for i in range(size // 100)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")).collect()
    total = sum(sizes.values())
    want = {"c": 900, **{s: (total - 900) * w / 12 for s, w in (("a", 5), ("b", 2), (None, 5))}}
    for source, target in want.items():
        own = [r for r in mixed if r.source == source]
        assert abs(own[0].target - target) < 1e-6
        assert abs(sum(p.n_words for r in own for p in r.pieces or []) - target) <= mixing.BLOCK_WORDS
