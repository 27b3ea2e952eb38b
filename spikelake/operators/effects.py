"""Players' own strength, separated from whom they played with and against.

Duels and rounds are reduced to counts per pair of players and per pair of
line-ups before anything is fitted. Both fits solve their equations by conjugate
gradients. The equations have one row for each player and stay distributed, all
entries of a player in one task. The driver holds one number for each player and
gets one for each with every product; no matrix ever comes to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 60
PRECISION = 1e-10
"""Newton's method ends when no rating moves by more than this."""

PRODUCTS = 1000
"""Conjugate gradients end after so many products, if they are not precise enough before."""

RATING_MEAN = 1500
RATING_SCALE = 400 / math.log(10)

PLAYER = ("league_alias", "player_id")


def numbered(players: DataFrame) -> DataFrame:
    """The distinct players of each league with their place in the vector of effects.

    The window has no partitions, but its rows are as few as the numbers that
    the driver holds anyway.
    """
    order = Window.orderBy(*PLAYER)
    return players.select(*PLAYER).distinct().withColumn("place", F.row_number().over(order) - 1)


def _by_place(entries: DataFrame) -> DataFrame:
    """Keeps the entries of each place together, in one partition for each core: every product is a job over all of them."""
    return entries.repartition(entries.sparkSession.sparkContext.defaultParallelism, "place").persist()


def _sums(entries: DataFrame, size: int, term: Callable[..., np.ndarray]) -> np.ndarray:
    """The sum of `term` over the entries of each place; it gets the columns of many entries as arrays."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, met = np.zeros(size), np.zeros(size, dtype=bool)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            total += np.bincount(columns[0], term(*columns), size)
            met[columns[0]] = True
        places = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(total[places])], ["place", "total"])

    found = entries.mapInArrow(add, "place int, total double").toArrow()
    return np.bincount(found["place"].to_numpy(), found["total"].to_numpy(), size)


def _solved(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, diagonal: np.ndarray, precision: float) -> np.ndarray:
    """The x with product(x) = right, by conjugate gradients scaled by the diagonal.

    It is found once what is left of the right side is `precision` times as long as at first.
    """
    x, left = np.zeros_like(right), right
    way = left / diagonal
    length = left @ way
    enough = precision**2 * length
    for _ in range(PRODUCTS):
        if length <= enough:
            break
        bent = product(way)
        step = length / (way @ bent)
        x, left = x + step * way, left - step * bent
        before, length = length, left @ (left / diagonal)
        way = left / diagonal + length / before * way
    return x


def _with_effects(players: DataFrame, effects: np.ndarray) -> DataFrame:
    rows = list(enumerate(effects.tolist()))
    return players.join(players.sparkSession.createDataFrame(rows, "place int, effect double"), "place").drop("place")


def duel_ratings(duels: DataFrame) -> DataFrame:
    """Rates players by the duels they won and lost, each weighed by the opponent's strength.

    `duels` has league_alias, winner_id, loser_id and duels. A player's strength
    r makes the log-likelihood of all results, less half the sum of squared
    strengths, as large as it can be, if the chance to beat another player is
    the logistic function of the difference. It is found by Newton's method.
    Leagues do not mix.
    """
    sides = [
        duels.select("league_alias", F.col(who).alias("player_id"), (F.col("duels") * won).alias("duels_won"), (F.col("duels") * (1 - won)).alias("duels_lost"))
        for who, won in (("winner_id", 1), ("loser_id", 0))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy(*PLAYER).agg(F.sum("duels_won").alias("duels_won"), F.sum("duels_lost").alias("duels_lost")).persist()
    players = numbered(counts).persist()
    size = players.count()
    if not size:
        return counts.withColumn("rating", F.lit(None).cast("double"))
    places = [players.select("league_alias", F.col("player_id").alias(f"{who}_id"), F.col("place").alias(who)) for who in ("winner", "loser")]
    met = duels.join(places[0], ["league_alias", "winner_id"]).join(places[1], ["league_alias", "loser_id"])
    both = F.array(*(F.struct(F.col(own).alias("place"), F.col(other).alias("other"), F.lit(sign).alias("sign")) for own, other, sign in (("winner", "loser", 1.0), ("loser", "winner", -1.0))))
    pairs = _by_place(met.select(F.inline(both), F.col("duels").cast("double")))
    strength = np.zeros(size)
    for _ in range(STEPS):

        def surprise(place, other, sign, duels, strength=strength):
            """What the results add to the slope: how unexpected they were."""
            return sign * duels / (1 + np.exp(sign * (strength[place] - strength[other])))

        def weight(place, other, sign, duels, strength=strength):
            chance = 1 / (1 + np.exp(strength[other] - strength[place]))
            return duels * chance * (1 - chance)

        def bend(way, weight=weight):
            return way + _sums(pairs, size, lambda place, other, *result: weight(place, other, *result) * (way[place] - way[other]))

        slope = _sums(pairs, size, surprise) - strength
        step = _solved(bend, slope, 1 + _sums(pairs, size, weight), 0.01)
        strength = strength + step
        if np.abs(step).max() < PRECISION:
            break
    pairs.unpersist()
    rating = (F.lit(RATING_MEAN) + F.lit(RATING_SCALE) * F.col("effect")).alias("rating")
    return counts.join(_with_effects(players, strength), [*PLAYER]).select(*PLAYER, "duels_won", "duels_lost", rating)


def round_effects(results: DataFrame, penalty: float = 100) -> DataFrame:
    """The share of rounds that an otherwise average team wins with each player.

    `results` has league_alias, attackers, defenders (player ids), rounds and won
    (by the attackers). A round's result is the league's attacking share, plus
    the effects of the attackers, less those of the defenders; effects are as
    small as `penalty` makes them. Teammates who always play together share
    their effect evenly; players who change teams tell them apart.
    """
    sides = F.concat(*(F.transform(side, lambda p: F.struct(p.alias("player_id"), F.lit(sign).alias("sign"))) for side, sign in (("attackers", 1.0), ("defenders", -1.0))))
    met = results.withColumn("line_up", F.monotonically_increasing_id()).persist()
    listed = met.select("line_up", "league_alias", "rounds", F.explode(sides).alias("p")).select("line_up", "league_alias", "rounds", "p.*")
    counts = listed.groupBy(*PLAYER).agg(F.sum("rounds").alias("rounds")).persist()
    players = numbered(counts).persist()
    n_players = players.count()
    if not n_players:
        return counts.withColumn("round_share", F.lit(None).cast("double"))
    leagues = [r[0] for r in players.select("league_alias").distinct().orderBy("league_alias").collect()]
    size = n_players + len(leagues)
    league_place = F.array_position(F.array(*map(F.lit, leagues)), F.col("league_alias")).cast("int") - 1 + n_players
    placed = listed.join(players, [*PLAYER]).groupBy("line_up").agg(F.collect_list(F.struct("place", "sign")).alias("members"))
    terms = F.concat("members", F.array(F.struct(league_place.alias("place"), F.lit(1.0).alias("sign"))))
    rows = met.join(placed, "line_up").select(terms.alias("terms"), "rounds", "won").select("*", F.explode("terms").alias("t"))
    wins = rows.groupBy("t.place").agg(F.sum(F.col("t.sign") * F.col("won")).alias("value"))
    shared = rows.select("t", "rounds", F.explode("terms").alias("o")).groupBy("t.place", F.col("o.place").alias("other"))
    shared = _by_place(shared.agg(F.sum(F.col("t.sign") * F.col("o.sign") * F.col("rounds")).alias("value")))
    held = np.where(np.arange(size) < n_players, float(penalty), 0.0)
    right = _sums(wins, size, lambda place, value: value)
    diagonal = held + _sums(shared, size, lambda place, other, value: value * (place == other))
    effects = _solved(lambda way: held * way + _sums(shared, size, lambda place, other, value: value * way[other]), right, diagonal, 1e-13)[:n_players]
    shared.unpersist()
    return counts.join(_with_effects(players, effects), [*PLAYER]).select(*PLAYER, "rounds", (F.lit(0.5) + F.col("effect")).alias("round_share"))
