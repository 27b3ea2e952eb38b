"""Teams against every possible assignment, on made-up players."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from spikelake.operators import composition

ROLES = {"entry": {"kills": 1, "firsts": 2}, "support": {"kills": 1, "assists": 2}, "anchor": {"kills": 1, "taken": -1}, "flex": {"kills": 2}}
MEASURES = ("kills", "firsts", "assists", "taken")


def every_assignment(players):
    """The best team, found by scoring all of them."""
    values = np.array([p[1:] for p in players], dtype=float)
    spread = values.std(axis=0)
    standard = np.where(spread > 0, (values - values.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    fits = [[round(sum(w * standard[i][MEASURES.index(m)] for m, w in weights.items()), 6) for weights in ROLES.values()] for i in range(len(players))]
    teams = itertools.permutations(range(len(players)), len(ROLES))
    best = min(teams, key=lambda team: (-round(sum(fits[i][r] for r, i in enumerate(team)), 6), [players[i][0] for i in team]))
    return {role: players[i][0] for role, i in zip(ROLES, best, strict=True)}


@pytest.mark.parametrize("seed", range(4))
def test_the_team_is_the_best_of_all_assignments(spark, seed):
    rng = random.Random(seed)
    # few different values, so that players and whole teams tie; one player is the best at everything
    players = [(pid, *(rng.randrange(4) for _ in MEASURES)) for pid in rng.sample(range(100), 8)] + [(500, 9, 9, 9, 0)]
    rows = spark.createDataFrame(players, "player_id long, kills long, firsts long, assists long, taken long").repartition(3)
    team = composition.compose_team(rows, ROLES).collect()
    assert {r.role: r.player_id for r in team} == every_assignment(players)
    assert sorted(r.pick for r in team) == [1, 2, 3, 4]


def test_short_and_empty_shortlists(spark):
    schema = "player_id long, kills long, firsts long, assists long, taken long"
    team = composition.compose_team(spark.createDataFrame([(1, 5, 5, 0, 1), (2, 3, 0, 5, 1)], schema), ROLES).collect()
    assert sorted(r.player_id for r in team) == [1, 2] and len({r.role for r in team}) == 2
    assert composition.compose_team(spark.createDataFrame([], schema), ROLES).count() == 0


def test_profiles_join_games_and_actions(spark):
    report = spark.createDataFrame(
        [
            ("one", 1, 2024, 10, 130, 80, 6, "attacking team", ["NA"]),
            ("one", 1, 2024, 10, 50, 60, 2, "defending team", ["NA"]),
            ("two", 1, 2024, 10, 0, 0, 0, "attacking team", ["EMEA"]),
            ("one", 2, 2024, 10, 10, 10, 1, "attacking team", []),
        ],
        "league_alias string, player_id long, year int, esports_game_id long, damage_dealt long, damage_taken long, players_killed long,"
        "team_role string, regions array<string>",
    )
    actions = spark.createDataFrame(
        [("one", 1, "A", 8, 4, 0, 6, 2), ("one", 1, "D", 12, 1, 5, 4, 0), ("three", 1, "A", 99, 99, 99, 99, 99)],
        "league_alias string, player_id long, team_mode string, rounds long, opening_kills long, opening_deaths long, abilities_used long, spikes_planted long",
    )
    got = {r.player_id: r for r in composition.profiles(report, actions).collect()}
    assert (got[1].games, got[1].kills, got[1].damage_dealt, got[1].weaker_side_kills) == (2, 0.4, 9, 2 / 12)
    assert (got[1].opening_kills, got[1].opening_deaths, got[1].abilities_used, got[1].spikes_planted) == (0.25, 0.25, 0.5, 0.1)
    assert got[1].regions == ["EMEA", "NA"] and got[2].regions == []
    assert got[2].weaker_side_kills == 0 and got[2].opening_kills == 0
