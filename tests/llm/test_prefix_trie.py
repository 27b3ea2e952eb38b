"""The conversation trie against one built node by node. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from spikelake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def built(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        """Leaves and saved words of the subtree."""
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return sorted((tuple(r)[:8] for r in prefix_trie.build(turns, ids).collect()), key=str)


def rows_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_trie_built_node_by_node(spark, seed):
    rng = random.Random(seed)
    made = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "tell me more", "a b  c"])) for _ in range(rng.randrange(1, 5))] for i in range(300)}
    made |= {1000 + i: [("user", "same start"), *[("user", f"turn {t}") for t in range(30)], ("user", str(i // 2))] for i in range(4)}  # long, and alike for long
    made |= {2000: [("user", f"alone {t}") for t in range(60)], 2001: []}
    made |= {3000 + i: [("user", "copy")] for i in range(700)}  # more ids than one run joins
    assert trie(spark, rows_of(made), made) == built(made)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", None), (1, 0, None, None, None), (None, 0, "user", "no conversation", None), (2, 5, "user", "first", None)]
    assert trie(spark, rows + [(2, 5, "user", "first", None)]) == built({1: [("user", "first"), ("", "")], 2: [("user", "first")] * 2})
    assert trie(spark, []) == []
