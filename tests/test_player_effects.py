"""Ratings and effects against direct solutions, on made-up results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from spikelake.operators import analytics, effects, rounds
from spikelake.plans import queries
from spikelake.testing.compare import diff

DUELS = "league_alias string, winner_id long, loser_id long, duels long"
RESULTS = "league_alias string, attackers array<long>, defenders array<long>, rounds long, won long"


def newton(duels):
    """Strengths of one league's players from the full matrix of second derivatives."""
    ids = sorted({p for a, b, _ in duels for p in (a, b)})
    place = {p: i for i, p in enumerate(ids)}
    r = np.zeros(len(ids))
    for _ in range(100):
        slope, curve = -r.copy(), np.eye(len(ids))
        for a, b, n in duels:
            d = np.zeros(len(ids))
            d[place[a]] += 1
            d[place[b]] -= 1
            p = 1 / (1 + np.exp(-d @ r))
            slope += n * (1 - p) * d
            curve += n * p * (1 - p) * np.outer(d, d)
        r += np.linalg.solve(curve, slope)
    return dict(zip(ids, 1500 + 400 * r / np.log(10), strict=True))


def test_ratings_equal_a_direct_solution(spark):
    rng = random.Random(1)
    made = {
        "one": [(a, b, rng.randrange(1, 30)) for a in range(12) for b in range(12) if a != b and rng.random() < 0.4],
        "two": [(1, 2, 1), (5, 6, 900), (6, 7, 3)],  # no chain of duels joins 1 and 5; 6 hardly ever wins against 5
    }
    rows = [(league, *d) for league, duels in made.items() for d in duels]
    rng.shuffle(rows)
    got = {(r.league_alias, r.player_id): r for r in effects.duel_ratings(spark.createDataFrame(rows, DUELS).repartition(5)).collect()}
    for league, duels in made.items():
        expected = newton(duels)
        assert {p for alias, p in got if alias == league} == set(expected)
        for player, rating in expected.items():
            row = got[league, player]
            assert row.rating == pytest.approx(rating, abs=1e-6)
            assert row.duels_won == sum(n for a, _, n in duels if a == player)
            assert row.duels_lost == sum(n for _, b, n in duels if b == player)
        assert np.mean([got[league, p].rating for p in expected]) == pytest.approx(1500, abs=1e-6)


def test_no_duels_and_no_rounds_give_no_rows(spark):
    assert effects.duel_ratings(spark.createDataFrame([], DUELS)).count() == 0
    assert effects.round_effects(spark.createDataFrame([], RESULTS)).count() == 0


def played(strengths, seed, rounds_each=40, meetings=60):
    """Rounds of teams of five, drawn anew for each meeting."""
    rng = random.Random(seed)
    rows = []
    for _ in range(meetings):
        ten = rng.sample(sorted(strengths), 10)
        chance = 0.5 + sum(strengths[p] for p in ten[:5]) - sum(strengths[p] for p in ten[5:])
        rows.append((sorted(ten[:5]), sorted(ten[5:]), rounds_each, sum(rng.random() < chance for _ in range(rounds_each))))
    return rows


def test_round_effects_equal_a_direct_solution(spark):
    made = {"one": played({p: 0 for p in range(20)}, 2), "two": played({p: 0 for p in range(10, 24)}, 3, meetings=15)}
    rows = [(league, *r) for league, results in made.items() for r in results]
    got = {(r.league_alias, r.player_id): r for r in effects.round_effects(spark.createDataFrame(rows, RESULTS), penalty=70).collect()}
    for league, results in made.items():
        ids = sorted({p for a, d, _, _ in results for p in a + d})
        x = np.array([[1, *((p in a) - (p in d) for p in ids)] for a, d, _, _ in results], dtype=float)
        n, won = (np.array([r[i] for r in results], dtype=float) for i in (2, 3))
        ridge = np.diag([0, *[70.0] * len(ids)])
        expected = np.linalg.solve(x.T @ (x * n[:, None]) + ridge, x.T @ won)[1:]
        for player, effect in zip(ids, expected, strict=True):
            assert got[league, player].round_share == pytest.approx(0.5 + effect, abs=1e-8)
            assert got[league, player].rounds == sum(k for a, d, k, _ in results if player in a + d)


def test_the_leader_is_found_among_changing_teammates(spark):
    leader = 7
    rows = [("one", *r) for r in played({p: 0.25 if p == leader else 0 for p in range(15)}, 4)]
    own = effects.round_effects(spark.createDataFrame(rows, RESULTS))
    pistol = spark.createDataFrame(
        [("one", 3, True, 9, 900)] * 5, "league_alias string, player_id long, round_won boolean, players_killed long, damage_dealt long"
    )
    ranked = {r.player_id: r for r in analytics.leaders(own, pistol).collect()}
    assert ranked[leader].leadership_rank == 1  # although another player has the best record in pistol rounds
    assert ranked[3].pistol_rank == 1
    assert sorted(r.leadership_rank for r in ranked.values()) == list(range(1, 16))


def test_the_driver_gets_one_number_for_each_player(spark, monkeypatch):
    players = 150
    duels = spark.createDataFrame([("one", p, (p + k) % players, k) for p in range(players) for k in (1, 2, 7)], DUELS)
    sent, to_arrow = [], type(duels).toArrow
    monkeypatch.setattr(type(duels), "toArrow", lambda df: sent.append(to_arrow(df)) or sent[-1])
    assert effects.duel_ratings(duels).count() == players
    assert {(t.num_rows, t.column_names[0], str(t.schema.types[1])) for t in sent} == {(players, "place", "double")}
