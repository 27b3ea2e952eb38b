"""Near-duplicates among rows that are repeated as a whole."""

from __future__ import annotations

import random

from spikelake.llm import near_dedup


def test_repeated_rows_hide_no_link(spark):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(150):  # pairs that share one edit; each text has two more of its own
        at = rng.sample(range(5, 145, 10), 3)
        for k in (0, 1):
            own = {at[0]: f"pair{i}", at[1]: f"a{i}-{k}", at[2]: f"b{i}-{k}"}
            docs.append((2 * i + k, " ".join(own.get(p, w) for p, w in enumerate(base))))
    docs.append((None, docs[0][1]))
    got = near_dedup.link(spark.createDataFrame(docs * 4, "doc_id long, text string"), 85).collect()
    assert len(got) == 4 * len(docs)
    assert {(r.doc_id, r.component_id) for r in got} == {(None, 0)} | {(i, i - i % 2) for i in range(300)}
