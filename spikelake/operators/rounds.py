"""What happened in the rounds of accepted games: line-ups, winners, killing hits and what players did.

A round is one row keyed by (file_path, round_num) that carries its line-up and
its game's player numbers. Events are joined to rounds, never to whole games, so
one very long file spreads over as many tasks as it has rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikelake.operators.events import game_maps, snapshots
from spikelake.operators.games import GameBuild

ROUND = ("file_path", "round_num")

ROLE_COUNTS = ("hits", "headshots", "opening_kills", "opening_deaths", "abilities_used", "spikes_planted")


def played_rounds(build: GameBuild) -> DataFrame:
    """Every round of the accepted games that lists players.

    `players` holds player_id, team_id and team_mode of each listed number;
    `attackers_won` is NULL unless the round's first end event names a winner.
    """
    accepted = build.audit_full.filter(F.col("status") == "ok").select("file_path", "league_alias", "year", "esports_game_id", "tournament_id")
    games = accepted.join(build.mapped_files.select("file_path", "participant_mapping"), "file_path")
    line_ups = build.rosters_by_number.groupBy(*ROUND).agg(F.collect_list(F.struct("player_id", "team_id", "team_mode")).alias("players"))
    winners = (
        build.facts.filter((F.col("name") == "roundEnded") & F.col("round_num").isNotNull())
        .groupBy(*ROUND)
        .agg(F.min_by(F.struct("winning_team"), F.col("event_pos")).alias("first_end"))
    )
    sides = build.first_configs.select(*ROUND, "attacking_team")
    rounds = line_ups.join(sides.hint("merge"), [*ROUND]).join(winners.hint("merge"), [*ROUND], "left").join(games.hint("merge"), "file_path")
    return rounds.withColumn("attackers_won", F.col("first_end.winning_team") == F.col("attacking_team")).drop("first_end", "attacking_team")


def killing_hits(build: GameBuild, rounds: DataFrame) -> DataFrame:
    """The killing hits of the given rounds, with global player ids beside the round's columns."""
    kills = build.hits.filter("kill_event").select(*ROUND, "event_pos", "causer_num", "victim_num")
    mapped = [F.try_element_at("participant_mapping", F.col(f"{who}_num")).alias(f"{who}_id") for who in ("causer", "victim")]
    return kills.join(rounds.hint("merge"), [*ROUND]).select(*rounds.columns, "event_pos", *mapped)


def listed(player_id: Column, field: str) -> Column:
    """The distinct values of a field of the round's line-up rows of one player; empty for a player not listed."""
    return F.array_distinct(F.transform(F.filter("players", lambda p: p["player_id"] == player_id), lambda p: p[field]))


def duels(build: GameBuild) -> DataFrame:
    """How often each player of a league killed each other one: winner_id, loser_id, duels.

    A killing hit is a duel if both players are in the round's line-ups and not
    just in one same team.
    """
    kills = killing_hits(build, played_rounds(build))
    won, lost = listed(F.col("causer_id"), "team_id"), listed(F.col("victim_id"), "team_id")
    opposed = (F.size(won) > 0) & (F.size(lost) > 0) & (F.size(F.array_union(won, lost)) > 1)
    return (
        kills.filter(opposed)
        .groupBy("league_alias", F.col("causer_id").alias("winner_id"), F.col("victim_id").alias("loser_id"))
        .agg(F.count(F.lit(1)).alias("duels"))
    )


def role_metrics(build: GameBuild) -> DataFrame:
    """What each player did per league and side: hits, headshots, first kills and deaths, abilities, plants.

    Counts of a round go to the side on which its line-up lists the player.
    Actions of numbers that the game does not map, or of players whom the round
    does not list, count for nobody.
    """
    rounds = played_rounds(build)
    zero = {c: F.lit(0).cast("long").alias(c) for c in ("rounds", *ROLE_COUNTS)}

    def counted(**counts: Column) -> list[Column]:
        return [counts[c].cast("long").alias(c) if c in counts else zero[c] for c in zero]

    events = (
        build.facts.filter(F.col("name").isin("damageEvent", "abilityUsed", "spikePlanted"))
        .select(*ROUND, "event_pos", "name", F.coalesce("causer_num", "actor_num").alias("player_num"), "victim_num", "kill_event", "hit_location")
        .distinct()
    )
    is_hit = F.col("name") == "damageEvent"
    done = events.filter(F.col("player_num").isNotNull()).groupBy(*ROUND, "player_num").agg(
        *counted(
            hits=F.count_if(is_hit),
            headshots=F.count_if(is_hit & (F.col("hit_location") == "HEAD")),
            abilities_used=F.count_if(F.col("name") == "abilityUsed"),
            spikes_planted=F.count_if(F.col("name") == "spikePlanted"),
        )
    )
    first = events.filter(is_hit & F.col("kill_event")).groupBy(*ROUND).agg(F.min_by(F.struct("player_num", "victim_num"), F.col("event_pos")).alias("kill"))
    opening_kills = first.select(*ROUND, F.col("kill.player_num").alias("player_num"), *counted(opening_kills=F.lit(1)))
    opening_deaths = first.select(*ROUND, F.col("kill.victim_num").alias("player_num"), *counted(opening_deaths=F.lit(1)))
    player = F.try_element_at("participant_mapping", F.col("player_num"))
    actions = done.unionByName(opening_kills).unionByName(opening_deaths).join(rounds.hint("merge"), [*ROUND]).withColumn("player_id", player)
    by_side = actions.select("league_alias", "player_id", F.explode(listed(F.col("player_id"), "team_mode")).alias("team_mode"), *zero)
    present = F.explode(F.array_distinct(F.transform("players", lambda p: F.struct(p["player_id"], p["team_mode"])))).alias("p")
    seen = rounds.select("league_alias", present).select("league_alias", F.col("p.player_id"), F.col("p.team_mode"), *counted(rounds=F.lit(1)))
    return by_side.unionByName(seen).groupBy("league_alias", "player_id", "team_mode").agg(*(F.sum(c).alias(c) for c in zero))


def tournament_standings(build: GameBuild) -> DataFrame:
    """Games and rounds that each team won and lost in each tournament, and its place.

    The first end event of a game or round names its winner; one without a
    winner that the game maps counts for nobody. Teams are ranked by games won,
    then by rounds won less rounds lost; equal teams share a place.
    """
    first = F.min_by(F.struct("winning_team"), F.col("event_pos"))["winning_team"].alias("winning_team")
    ends = build.facts.select("file_path", "round_num", "event_pos", "name", "winning_team")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    games = ends.filter(F.col("name") == "gameDecided").groupBy("file_path").agg(first)
    rounds = ends.filter((F.col("name") == "roundEnded") & F.col("round_num").isNotNull()).groupBy(*ROUND).agg(first).drop("round_num")
    won = games.select("*", one.alias("games"), none.alias("rounds")).unionByName(rounds.select("*", none.alias("games"), one.alias("rounds")))
    won = won.groupBy("file_path", "winning_team").agg(F.sum("games").alias("games"), F.sum("rounds").alias("rounds"))
    accepted = build.audit_full.filter(F.col("status") == "ok").select("file_path", "league_alias", "tournament_id")
    mapped = won.join(build.mapped_files.select("file_path", "team_mapping"), "file_path")
    winner = F.try_element_at("team_mapping", F.col("winning_team"))
    # As many winners as the game has team numbers.
    winners = mapped.select("file_path", winner.alias("team_id"), "games", "rounds").filter(F.col("team_id").isNotNull()).groupBy("file_path")
    winners = winners.agg(F.collect_list(F.struct("team_id", "games", "rounds")).alias("winners"))
    teams = build.rosters_by_number.select("file_path", "team_id").distinct().join(accepted, "file_path").join(winners, "file_path", "left")

    def counted(what: str, own: bool) -> Column:
        of = F.filter(F.coalesce("winners", F.array()), lambda w: (w["team_id"] == F.col("team_id")) == F.lit(own))
        return F.sum(F.aggregate(of, none, lambda total, w: total + w[what])).alias(f"{what}_{'won' if own else 'lost'}")

    table = teams.groupBy("league_alias", "tournament_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"), counted("games", True), counted("games", False), counted("rounds", True), counted("rounds", False)
    )
    order = Window.partitionBy("league_alias", "tournament_id").orderBy(F.desc("games_won"), F.desc(F.col("rounds_won") - F.col("rounds_lost")))
    return table.withColumn("place", F.rank().over(order).cast("long"))


def teammate_trades(build: GameBuild, seconds: float = 5) -> DataFrame:
    """How often each player avenged each teammate's death within so many seconds.

    A death by an opponent is avenged by whoever makes the round's next killing
    hit on that opponent, if it comes in time.
    """
    rounds = played_rounds(build)
    times = build.facts.filter((F.col("name") == "damageEvent") & F.col("kill_event")).select(*ROUND, "event_pos", "game_time").distinct()
    kills = killing_hits(build, rounds.select(*ROUND, "participant_mapping")).join(times, [*ROUND, "event_pos"])
    hit = F.struct("event_pos", "causer_id", "victim_id", "game_time")
    in_order = kills.groupBy(*ROUND).agg(F.sort_array(F.collect_list(hit)).alias("kills"))

    def with_avenger(death: Column) -> Column:
        later = F.filter("kills", lambda k: (k["victim_id"] == death["causer_id"]) & (k["event_pos"] > death["event_pos"]))
        answer = F.get(later, F.lit(0))
        in_time = answer["game_time"] - death["game_time"] <= 1000 * seconds
        killer_teams = listed(death["causer_id"], "team_id")
        return F.struct(death["victim_id"].alias("victim_id"), killer_teams.alias("killer_teams"), F.when(in_time, answer["causer_id"]).alias("avenger_id"))

    played = rounds.join(in_order, [*ROUND], "left").withColumn("deaths", F.transform(F.coalesce("kills", F.array()), with_avenger))
    pairs = F.flatten(
        F.transform(
            "players",
            lambda p: F.transform(
                F.filter("players", lambda t: (t["team_id"] == p["team_id"]) & (t["player_id"] != p["player_id"])),
                lambda t: F.struct(p["player_id"].alias("player_id"), t["player_id"].alias("teammate_id"), p["team_id"].alias("team_id")),
            ),
        )
    )
    met = played.select("league_alias", "deaths", F.explode(F.array_distinct(pairs)).alias("p")).select("league_alias", "deaths", "p.*")
    lost = F.filter(
        "deaths", lambda d: (d["victim_id"] == F.col("teammate_id")) & (F.size(d["killer_teams"]) > 0) & ~F.array_contains(d["killer_teams"], F.col("team_id"))
    )
    avenged = F.filter(lost, lambda d: d["avenger_id"] == F.col("player_id"))
    return met.groupBy("league_alias", "player_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum(F.size(lost).cast("long")).alias("teammate_deaths"), F.sum(F.size(avenged).cast("long")).alias("trades")
    )


def decided_rounds(rounds: DataFrame) -> DataFrame:
    """Rounds with a known winner whose line-up lists nobody twice."""
    ids = F.col("players.player_id")
    return rounds.filter(F.col("attackers_won").isNotNull() & (F.size(F.array_distinct(ids)) == F.size(ids)))


def line_up_results(rounds: DataFrame) -> DataFrame:
    """Rounds played and won by the attackers for each pair of line-ups that met: attackers, defenders, rounds, won."""

    def side(mode: str) -> Column:
        of_side = F.filter("players", lambda p: p["team_mode"] == mode)
        return F.sort_array(F.transform(of_side, lambda p: p["player_id"]))

    return (
        decided_rounds(rounds)
        .groupBy("league_alias", side("A").alias("attackers"), side("D").alias("defenders"))
        .agg(F.count(F.lit(1)).alias("rounds"), F.sum(F.col("attackers_won").cast("long")).alias("won"))
    )


def kill_impact(build: GameBuild) -> DataFrame:
    """Kills and deaths of each player of a league, and how much they changed the side's chance to win.

    The attackers' chance with so many players alive on either side is their
    share of wins over the league's rounds that came to it. A player dies once a
    round, with the first killing hit on them.
    """
    rounds = decided_rounds(played_rounds(build))
    kills = killing_hits(build, rounds).filter(F.size(listed(F.col("victim_id"), "team_mode")) > 0)
    deaths = kills.groupBy(*ROUND, "victim_id").agg(F.min(F.struct("event_pos", "causer_id")).alias("first"))
    side = F.get(listed(F.col("d.victim_id"), "team_mode"), F.lit(0))
    in_order = deaths.groupBy(*ROUND).agg(F.sort_array(F.collect_list(F.struct("first.event_pos", "victim_id", "first.causer_id"))).alias("deaths"))
    played = rounds.join(in_order, [*ROUND], "left")
    modes = F.transform(F.coalesce("deaths", F.array()), lambda d: F.get(F.filter("players", lambda p: p["player_id"] == d["victim_id"]), F.lit(0))["team_mode"])
    played = played.withColumn("dead", modes)

    def alive(mode: str, deaths_before: Column) -> Column:
        """Players of a side alive after so many deaths of the round."""
        all_of = F.size(F.filter("players", lambda p: p["team_mode"] == mode))
        return all_of - F.size(F.filter(F.slice("dead", F.lit(1), deaths_before), lambda m: m == mode))

    def state(deaths_before: Column) -> Column:
        return F.struct(alive("A", deaths_before).alias("attackers"), alive("D", deaths_before).alias("defenders"))

    states = F.transform(F.sequence(F.lit(0), F.size("dead")), state)
    played = played.select("league_alias", "players", "attackers_won", "deaths", states.alias("states"))
    passed = played.select("league_alias", F.explode("states").alias("state"), F.col("attackers_won").cast("int").alias("won"))
    chance = passed.groupBy("league_alias", "state").agg(F.avg("won").alias("chance"))
    # One row for each number of players that can be left on both sides: a few dozen a league.
    small = F.broadcast(chance)
    swings = played.select("league_alias", "players", "states", F.posexplode("deaths").alias("at", "d")).select(
        "league_alias", "players", "d", side.alias("victim_side"), F.get("states", F.col("at")).alias("before"), F.get("states", F.col("at") + 1).alias("after")
    )
    for moment in ("before", "after"):
        named = small.select("league_alias", F.col("state").alias(moment), F.col("chance").alias(f"chance_{moment}"))
        swings = swings.join(named, ["league_alias", moment])
    swing = F.col("chance_after") - F.col("chance_before")
    causer_side = F.get(listed(F.col("d.causer_id"), "team_mode"), F.lit(0))

    def counted(player: Column, mode: Column, kills: int) -> DataFrame:
        own = F.when(mode == "A", swing).when(mode == "D", -swing)
        rows = swings.select("league_alias", player.alias("player_id"), own.alias("swing")).filter("swing is not null")
        one, other = (F.lit(x).cast("long") for x in (kills, 1 - kills))
        return rows.select("league_alias", "player_id", one.alias("kills"), other.alias("deaths"), (one * F.col("swing")).alias("kill_impact"), (other * F.col("swing")).alias("death_impact"))

    listed_players = rounds.select("league_alias", F.explode("players.player_id").alias("player_id")).distinct()
    nothing = listed_players.select("*", *(F.lit(0).cast(t).alias(c) for c, t in (("kills", "long"), ("deaths", "long"), ("kill_impact", "double"), ("death_impact", "double"))))
    rows = nothing.unionByName(counted(F.col("d.causer_id"), causer_side, 1)).unionByName(counted(F.col("d.victim_id"), F.col("victim_side"), 0))
    return rows.groupBy("league_alias", "player_id").agg(*(F.sum(c).alias(c) for c in ("kills", "deaths", "kill_impact", "death_impact")))


def kill_positions(build: GameBuild, cell: float = 1000) -> DataFrame:
    """Kills and deaths per map, side and square of the map, `cell` units wide.

    A player stood where the round's last snapshot before the hit shows them.
    Hits of players whom no earlier snapshot shows, or whom the round does not
    list, are left out. Snapshots are by far the most frequent events: each is
    sent once, as one row, to the kills of its round.
    """

    def moment(who: str) -> Column:
        is_kill = F.lit(int(who == "causer")).cast("long")
        return F.struct("event_pos", F.col(f"{who}_num").alias("player_num"), is_kill.alias("kills"), (1 - is_kill).alias("deaths"))

    both = F.flatten(F.collect_list(F.array(moment("causer"), moment("victim"))))
    moments = build.hits.filter("kill_event").groupBy(*ROUND).agg(both.alias("moments"))
    rounds = played_rounds(build).join(game_maps(build.configs), "file_path", "left").select(*ROUND, "map_name", "players", "participant_mapping")
    seen = snapshots(build.events_raw, build.leagues, build.years).join(moments.join(rounds, [*ROUND]), [*ROUND])
    one = seen.select(*ROUND, "event_pos", "map_name", "players", "participant_mapping", "moments", F.explode("positions").alias("p"))
    later = F.filter("moments", lambda m: (m["player_num"] == F.col("p.player_num")) & (m["event_pos"] > F.col("event_pos")))
    modes = listed(F.try_element_at("participant_mapping", F.col("p.player_num")), "team_mode")
    stood = one.select(*ROUND, "event_pos", "map_name", modes.alias("modes"), "p", F.explode(later).alias("m"))
    last = stood.groupBy(*ROUND, "m").agg(F.max(F.struct("event_pos", "p", "map_name", "modes")).alias("at"))
    square = [F.floor(F.col(f"at.p.{axis}") / F.lit(cell)).alias(f"cell_{axis}") for axis in ("x", "y")]
    placed = last.select("at.map_name", F.explode("at.modes").alias("team_mode"), *square, "m.kills", "m.deaths")
    return placed.groupBy("map_name", "team_mode", "cell_x", "cell_y").agg(F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths"))
