"""Picks a team from a shortlist: players and their roles together, for the best total."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelake.functions.labels import team_role

SUMS = ("damage_dealt", "damage_taken", "players_killed")
RATES = ("opening_kills", "opening_deaths", "abilities_used", "spikes_planted")

ROLE_WEIGHTS = {
    "duelist": {"kills": 1, "opening_kills": 2},
    "initiator": {"kills": 1, "damage_dealt": 1, "abilities_used": 1},
    "controller": {"kills": 1, "abilities_used": 1, "spikes_planted": 1},
    "sentinel": {"kills": 1, "opening_deaths": -1, "damage_taken": -1},
    "flex": {"kills": 1, "weaker_side_kills": 2},
}
"""What each role asks of a player. Measures count in standard deviations from the shortlist's mean."""


def profiles(report: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per shortlisted player: games, regions, and what they did in each round on average.

    `report` has scouting_report rows, `actions` role_metrics rows. Long games
    count no more than short ones, as everything is divided by rounds. A player
    shortlisted in several leagues is one player, with the games of them all.
    """
    known = report.groupBy("player_id").agg(
        F.min("league_alias").alias("league_alias"),
        F.count_distinct("league_alias", "year", "esports_game_id").alias("games"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("regions")))).alias("regions"),
    )
    sums = report.groupBy("league_alias", "player_id", "team_role").agg(*(F.sum(c).alias(c) for c in SUMS))
    acted = actions.select("league_alias", "player_id", team_role(F.col("team_mode")).alias("team_role"), "rounds", *RATES)
    sides = sums.join(acted, ["league_alias", "player_id", "team_role"], "left").withColumnRenamed("players_killed", "kills")

    def a_round(what: str, mode: str | None = None) -> Column:
        own = F.lit(True) if mode is None else F.col("team_role") == team_role(F.lit(mode))
        return F.coalesce(F.try_divide(F.sum(F.when(own, F.col(what))), F.sum(F.when(own, F.col("rounds")))), F.lit(0.0))

    measures = [a_round(c).alias(c) for c in ("kills", "damage_dealt", "damage_taken", *RATES)]
    weaker = F.least(a_round("kills", "A"), a_round("kills", "D")).alias("weaker_side_kills")
    return known.join(sides.groupBy("player_id").agg(*measures, weaker), "player_id")


def compose_team(players: DataFrame, roles: Mapping[str, Mapping[str, float]] = ROLE_WEIGHTS) -> DataFrame:
    """The players of a shortlist who together fill the roles best, one for each role.

    `players` has one row per player with the measures that the roles weigh.
    The team has the highest sum of scores of all possible teams; equal ones are
    decided by player ids in the order of roles. In the best team every role is
    held by one of its as many best candidates as there are roles, since the
    others can take no more than the rest of them; only those are combined.
    With fewer players than roles, some roles stay open.
    """
    everyone = Window.partitionBy()  # a shortlist: a few dozen rows

    def standard(measure: str) -> Column:
        deviation = F.col(measure) - F.avg(measure).over(everyone)
        return F.coalesce(F.try_divide(deviation, F.stddev_pop(measure).over(everyone)), F.lit(0.0))

    def score(weights: Mapping[str, float]) -> Column:
        return F.round(sum((w * standard(m) for m, w in weights.items()), F.lit(0.0)), 6)

    scored = players.select("player_id", *(score(weights).alias(role) for role, weights in roles.items()))
    member = "struct<score:double,player_id:bigint>"

    def best(role: str) -> Column:
        """The role's candidates, of equal ones those with smaller ids first."""
        candidates = F.collect_list(F.struct((-F.col(role)).alias("rest"), "player_id"))
        return F.transform(F.slice(F.sort_array(candidates), 1, len(roles)), lambda c: F.struct(-c["rest"], c["player_id"]).cast(member)).alias(role)

    teams = scored.agg(*map(best, roles)).withColumn("team", F.array().cast(f"array<{member}>"))
    nobody = F.lit(None).cast(member)
    for role in roles:
        free = F.filter(role, lambda c: ~F.exists("team", lambda t: F.coalesce(t["player_id"] == c["player_id"], F.lit(False))))
        teams = teams.withColumn("member", F.explode(F.array_append(free, nobody)))
        teams = teams.withColumn("team", F.array_append("team", F.col("member"))).drop("member")
    filled = F.filter("team", lambda t: t.isNotNull())
    total = F.round(F.aggregate(filled, F.lit(0.0), lambda s, t: s + t["score"]), 6)
    ids = F.transform("team", lambda t: t["player_id"])
    chosen = teams.orderBy(F.desc(F.size(filled)), F.desc(total), ids).limit(1)
    named = chosen.select(F.posexplode("team").alias("at", "m")).filter("m is not null")
    named = named.select("m.player_id", F.get(F.array(*map(F.lit, roles)), F.col("at")).alias("role"), "m.score")
    order = Window.orderBy(F.desc("score"), "player_id")  # one row for each role
    return named.withColumn("pick", F.row_number().over(order).cast("bigint")).join(players, "player_id")


def team_report(report: DataFrame, actions: DataFrame) -> DataFrame:
    """The best team from a scouting report, with what speaks for each player."""
    return compose_team(profiles(report, actions)).select(
        "league_alias",
        "player_id",
        "role",
        "pick",
        "games",
        *(F.round(c, 3).alias(f"{c}_per_round") for c in ("kills", "damage_dealt", "damage_taken", *RATES)),
        "score",
        "regions",
    )
