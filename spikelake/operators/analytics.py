"""Player and game analytics over the statistics table and the build's per-round data.

Totals use two-level aggregation (first per game, then per player) instead of
distinct counts, so one player or league with many games never funnels
through a single distinct-aggregation task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikelake.functions.labels import team_role

GAME = ("league_alias", "year", "esports_game_id")
SUMS = ("damage_dealt", "damage_taken", "players_killed")


def _sums(prefix: str = "") -> list:
    return [F.sum(f"{prefix}{c}").alias(c) for c in SUMS]


def player_totals(stats: DataFrame) -> DataFrame:
    """Per league and player: games, attack and defense games, and summed statistics."""
    per_game = stats.groupBy("league_alias", "player_id", "year", "esports_game_id").agg(
        F.max((F.col("team_mode") == "A").cast("int")).alias("_a"),
        F.max((F.col("team_mode") == "D").cast("int")).alias("_d"),
        *_sums(),
    )
    return per_game.groupBy("league_alias", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("_a").cast("bigint").alias("attack_games"),
        F.sum("_d").cast("bigint").alias("defense_games"),
        *_sums(),
    )


def tournament_player_totals(stats: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per league, tournament and player: games and summed statistics, with tournament name and status."""
    per_game = stats.groupBy("league_alias", "tournament_id", "player_id", "year", "esports_game_id").agg(*_sums())
    totals = per_game.groupBy("league_alias", "tournament_id", "player_id").agg(
        F.count(F.lit(1)).alias("games"), *_sums()
    )
    names = tournaments.select(
        "league_alias",
        "tournament_id",
        F.col("name").alias("tournament_name"),
        F.col("status").alias("tournament_status"),
    )
    return totals.join(names, ["league_alias", "tournament_id"], "left").select(
        "league_alias",
        "tournament_id",
        "player_id",
        "tournament_name",
        "tournament_status",
        "games",
        *SUMS,
    )


def game_damage_balance(stats: DataFrame) -> DataFrame:
    """Per accepted game: summed statistics and whether damage dealt equals damage taken."""
    return (
        stats.groupBy(*GAME)
        .agg(*_sums())
        .withColumn("balanced", F.col("damage_dealt") == F.col("damage_taken"))
    )


def ranked_game_summary(stats: DataFrame) -> DataFrame:
    """Statistics rows with `dealt_rank`: 1..rows of the game in ascending damage dealt.

    The window is partitioned per game, i.e. over twenty rows or so.
    """
    per_game = Window.partitionBy(*GAME).orderBy("damage_dealt", "team_id", "team_mode", "player_id")
    return stats.withColumn("dealt_rank", F.row_number().over(per_game).cast("bigint"))


def map_stats(accepted_summary: DataFrame, maps: DataFrame) -> DataFrame:
    """Per league, map, player and side: games on that map and summed statistics.

    `accepted_summary` holds accepted rows with their file_path; `maps` the map
    of each file. A NULL map is a group of its own.
    """
    rows = accepted_summary.join(maps, "file_path", "left")
    per_game = rows.groupBy("league_alias", "map_name", "player_id", "team_mode", "year", "esports_game_id").agg(
        *_sums()
    )
    return per_game.groupBy("league_alias", "map_name", "player_id", "team_mode").agg(
        F.count(F.lit(1)).alias("games"), *_sums()
    )


def pistol_round_stats(
    rosters: DataFrame, joined: DataFrame, results: DataFrame, accepted_files: DataFrame, rounds=(1, 13)
) -> DataFrame:
    """Each roster row of the pistol rounds of accepted games, with damage, kills and round result.

    rosters: file_path, round_num, team_id, team_mode, player_id (ids resolved);
    joined: per-round ledger sums matched to roster rows; results: first
    roundEnded winner per file and round, in in-game numbers; accepted_files:
    file_path with game keys and the team mapping.
    """
    rounds = [int(r) for r in rounds]
    sums = (
        joined.filter(F.col("round_num").isin(rounds))
        .groupBy("file_path", "round_num", "player_id")
        .agg(*_sums())
    )
    winners = results.filter(F.col("round_num").isin(rounds))
    base = (
        rosters.filter(F.col("round_num").isin(rounds))
        .join(accepted_files.hint("merge"), "file_path", "inner")
        .join(sums.hint("merge"), ["file_path", "round_num", "player_id"], "left")
        .join(winners.hint("merge"), ["file_path", "round_num"], "left")
    )
    winner_id = F.try_element_at("team_mapping", F.col("winning_team"))
    return base.select(
        "league_alias",
        "year",
        "esports_game_id",
        "round_num",
        "player_id",
        "team_id",
        "team_mode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMS],
        F.when(winner_id.isNotNull(), winner_id == F.col("team_id")).alias("round_won"),
    )


def round_win_rates(rosters: DataFrame, results: DataFrame, accepted_files: DataFrame) -> DataFrame:
    """Per league, team and side: rounds played, rounds with a known winner, rounds won and win rate.

    rosters: roster rows (file_path, round_num, team_id, team_mode) of each
    round's defining configuration; results: the first roundEnded winner per
    file and round, in in-game numbers; accepted_files: file_path with
    league_alias and the team mapping of accepted games. A round without a
    round-end event counts as played but not decided; win_rate is won over
    decided, NULL when none was decided.
    """
    sides = rosters.select("file_path", "round_num", "team_id", "team_mode").distinct()
    base = sides.join(accepted_files, "file_path", "inner").join(results, ["file_path", "round_num"], "left")
    winner_id = F.try_element_at("team_mapping", F.col("winning_team"))
    won = F.coalesce(winner_id == F.col("team_id"), F.lit(False)).cast("int")
    totals = base.groupBy("league_alias", "team_id", "team_mode").agg(
        F.count(F.lit(1)).alias("rounds_played"),
        F.count("winning_team").alias("rounds_decided"),
        F.sum(won).cast("bigint").alias("rounds_won"),
    )
    return totals.withColumn("win_rate", F.round(F.try_divide(F.col("rounds_won"), F.col("rounds_decided")), 4))


PRIOR_ROUNDS = 10
"""Even rounds that every player's pistol record starts with in the ranking."""


def leadership_ranking(pistol: DataFrame) -> DataFrame:
    """Rank players per league for the in-game leader role by their pistol-round record.

    Winning the two pistol rounds takes coordination rather than aim, so the
    ranking favours the share of decided pistol rounds that were won, then
    pistol rounds played, then kills in those rounds. Ranks go by a share
    damped with PRIOR_ROUNDS rounds won by half, so that a single win does not
    outrank a long strong record.
    """
    per_player = pistol.groupBy("league_alias", "player_id").agg(
        F.count(F.lit(1)).alias("pistol_rounds"),
        F.count("round_won").alias("decided"),
        F.sum(F.coalesce(F.col("round_won").cast("int"), F.lit(0))).cast("bigint").alias("pistol_wins"),
        F.sum("players_killed").alias("pistol_kills"),
        F.sum("damage_dealt").alias("pistol_damage"),
    )
    rate = F.try_divide("pistol_wins", "decided")
    damped = (F.col("pistol_wins") + PRIOR_ROUNDS / 2) / (F.col("decided") + PRIOR_ROUNDS)
    per_league = Window.partitionBy("league_alias").orderBy(
        F.desc(damped), F.desc("pistol_rounds"), F.desc("pistol_kills"), "player_id"
    )
    return per_player.withColumn("win_rate", F.round(rate, 4)).withColumn(
        "leadership_rank", F.row_number().over(per_league).cast("bigint")
    ).drop("decided")


def leaders(effects: DataFrame, pistol: DataFrame) -> DataFrame:
    """Rank players per league for the in-game leader role by what they add to their team's rounds.

    Teammates share every result, so a record of wins says little about one of
    them. `effects` holds round_share, the share of rounds that an average team
    wins with the player, estimated apart from teammates and opponents. Ranks
    follow it; equal shares are decided by the pistol-round ranking, which is
    shown beside it.
    """
    record = leadership_ranking(pistol).withColumnRenamed("leadership_rank", "pistol_rank")
    shown = effects.join(record.select("league_alias", "player_id", "pistol_rounds", "pistol_wins", "pistol_rank"), ["league_alias", "player_id"], "left")
    order = Window.partitionBy("league_alias").orderBy(F.desc(F.round("round_share", 9)), F.asc_nulls_last("pistol_rank"), "player_id")
    return shown.withColumn("leadership_rank", F.row_number().over(order).cast("bigint"))


def per_game_player_rows(stats: DataFrame, game_starts: DataFrame | None = None) -> DataFrame:
    """One row per league, player and game with both sides summed, plus the game's start time if known."""
    rows = stats.groupBy("league_alias", "player_id", "year", "esports_game_id").agg(*_sums())
    if game_starts is not None:
        rows = rows.join(game_starts, ["league_alias", "year", "esports_game_id"], "left")
    else:
        rows = rows.withColumn("game_start", F.lit(None).cast("string"))
    return rows


def stat_trend_annotation(
    stats: DataFrame, game_starts: DataFrame | None = None, stat: str = "damage_dealt", window: int = 3,
    tolerance: float = 0.1,
) -> DataFrame:
    """Annotate each player's per-game rows with the trend of a statistic over recent games.

    Games are ordered by year, start time and game id. `recent_avg` is the mean
    of the statistic over the player's previous `window` games in the league;
    `trend` is 'up' or 'down' when the game is more than `tolerance` above or
    below that mean, 'steady' otherwise, and 'new' for a first game.
    """
    rows = per_game_player_rows(stats, game_starts)
    order = Window.partitionBy("league_alias", "player_id").orderBy("year", "game_start", "esports_game_id")
    recent = order.rowsBetween(-int(window), -1)
    value = F.col(stat).cast("double")
    avg = F.avg(value).over(recent)
    annotated = rows.withColumn("recent_avg", F.round(avg, 2)).withColumn(
        "game_index", F.row_number().over(order).cast("bigint")
    )
    trend = (
        F.when(F.col("recent_avg").isNull(), F.lit("new"))
        .when(value > F.col("recent_avg") * (1 + tolerance), F.lit("up"))
        .when(value < F.col("recent_avg") * (1 - tolerance), F.lit("down"))
        .otherwise(F.lit("steady"))
    )
    return annotated.withColumn("stat", F.lit(stat)).withColumn("trend", trend)


def side_profiles(stats: DataFrame) -> DataFrame:
    """Per league, player and role (side): games and per-game averages of the statistics."""
    per_game = stats.groupBy("league_alias", "player_id", "team_mode", "year", "esports_game_id").agg(*_sums())
    return per_game.groupBy("league_alias", "player_id", team_role(F.col("team_mode")).alias("team_role")).agg(
        F.count(F.lit(1)).alias("games"), *[F.avg(c).alias(f"avg_{c}") for c in SUMS]
    )


def replacement_candidates(stats: DataFrame, player_id: int, league: str, role: str, n: int = 5) -> DataFrame:
    """Players of the same league and role whose per-game profile is closest to an unavailable player's.

    The profile is the per-game average of damage dealt, damage taken and
    kills on that side (role); distance is Euclidean after dividing each
    statistic by its league-and-role standard deviation. The baseline row
    (target profile and spreads) is a single row, so broadcasting it is safe;
    candidates are ranked by distance and the n closest returned.
    """
    key = ["league_alias", "team_role"]
    profiles = side_profiles(stats).filter((F.col("league_alias") == league) & (F.col("team_role") == role))
    spread = profiles.groupBy(*key).agg(*[F.stddev_pop(f"avg_{c}").alias(f"sd_{c}") for c in SUMS])
    target = profiles.filter(F.col("player_id") == F.lit(int(player_id))).select(
        *key, *[F.col(f"avg_{c}").alias(f"t_{c}") for c in SUMS]
    )
    baseline = target.join(spread, key, "inner")
    cand = profiles.filter(F.col("player_id") != F.lit(int(player_id))).join(F.broadcast(baseline), key, "inner")
    dist = F.lit(0.0)
    for c in SUMS:
        sd = F.greatest(F.coalesce(F.col(f"sd_{c}"), F.lit(0.0)), F.lit(1e-9))
        dist = dist + F.pow((F.col(f"avg_{c}") - F.col(f"t_{c}")) / sd, 2)
    ranked = cand.withColumn("distance", F.round(F.sqrt(dist), 4))
    order = Window.partitionBy(*key).orderBy("distance", "player_id")
    return (
        ranked.withColumn("candidate_rank", F.row_number().over(order).cast("bigint"))
        .filter(F.col("candidate_rank") <= F.lit(int(n)))
        .select(
            F.lit(int(player_id)).cast("bigint").alias("replaced_player_id"),
            "league_alias",
            "team_role",
            "candidate_rank",
            "player_id",
            "games",
            *[F.round(f"avg_{c}", 2).alias(f"avg_{c}") for c in SUMS],
            "distance",
        )
    )
