"""Tables with rows for every round are never sent whole to each task, however small their files are."""

from __future__ import annotations

import re

from sample_tables import tables
from spikelake.operators import rounds
from spikelake.plans import queries


def test_round_tables_are_joined_by_sorting(spark, capsys):
    build = queries._staged(spark, tables("sf0.001"))
    played = rounds.played_rounds(build)
    joined = {
        "summary": build.joined,
        "hits": build.damage_events,
        "ledger": build.round_damage,
        "kills": rounds.killing_hits(build, played),
        "actions": rounds.role_metrics(build),
        "line-ups": played,
        "pistol rounds": queries._pistol_rounds(build),
    }
    capsys.readouterr()
    found = {}
    for name, df in joined.items():
        df.explain()
        found[name] = re.search(r"\w+Join\b", capsys.readouterr().out).group()
    assert found == dict.fromkeys(joined, "SortMergeJoin")
