"""Master ("fixture") data: leagues, tournaments, teams and players of each league folder.

Every join stays inside one league folder (league_alias is part of each key),
because the same league or team can be listed in several folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelake.functions.labels import full_name, is_active


def project_leagues(leagues: DataFrame) -> DataFrame:
    return leagues.select(
        "league_alias", "league_id", F.col("name").alias("league_name"), F.col("region").alias("league_region")
    )


def project_tournaments(tournaments: DataFrame) -> DataFrame:
    return tournaments.select(
        "league_alias",
        "league_id",
        "tournament_id",
        F.col("name").alias("tournament_name"),
        F.col("status").alias("tournament_status"),
        F.col("time_zone").alias("tournament_tz"),
    )


def teams_deduped(teams: DataFrame) -> DataFrame:
    """One row per folder, home league and team, named by its first record in file order.

    The first name is kept even when it is NULL; a NULL home league is a group of its own.
    """
    return (
        teams.groupBy("league_alias", F.col("home_league_id").alias("league_id"), "team_id")
        .agg(F.min_by(F.struct(F.col("name").alias("team_name")), F.col("record_pos")).alias("_first"))
        .select("league_alias", "league_id", "team_id", F.col("_first.team_name").alias("team_name"))
    )


def players_deduped(players: DataFrame) -> DataFrame:
    """Distinct player rows per folder with full name and active flag.

    A player who changed team, handle, name or status keeps one row per variant.
    """
    return players.select(
        "league_alias",
        "player_id",
        F.col("home_team_id").alias("team_id"),
        F.col("handle").alias("player_handle"),
        full_name(F.col("first_name"), F.col("last_name")).alias("player_name"),
        is_active(F.col("status")).alias("player_is_active"),
    ).distinct()


def league_tournaments(leagues: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each folder's leagues with their tournaments; a league without any keeps one row."""
    t = project_tournaments(tournaments)
    return project_leagues(leagues).join(t, ["league_alias", "league_id"], "left").select(
        "league_alias",
        "league_id",
        "league_name",
        "league_region",
        "tournament_id",
        "tournament_name",
        "tournament_status",
        "tournament_tz",
    )


def fixture_data(leagues: DataFrame, tournaments: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """The wide master table: league x tournament x team x distinct player row, per folder."""
    lt = league_tournaments(leagues, tournaments)
    with_teams = lt.join(teams_deduped(teams), ["league_alias", "league_id"], "inner")
    with_players = with_teams.join(players_deduped(players), ["league_alias", "team_id"], "inner")
    return with_players.select(
        "league_alias",
        "league_id",
        "league_name",
        "league_region",
        "tournament_id",
        "tournament_name",
        "tournament_status",
        "tournament_tz",
        "team_id",
        "team_name",
        "player_id",
        "player_handle",
        "player_name",
        "player_is_active",
    )


def folder_player_regions(leagues: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct (league_alias, league_region, player_id) of the fixture table.

    The tournament join is left out: a left join cannot add or remove a
    (region, player) pair, it only repeats rows that the distinct removes.
    Teams and players are reduced to their join keys first.
    """
    team_keys = teams.select("league_alias", F.col("home_league_id").alias("league_id"), "team_id").distinct()
    player_keys = players.select("league_alias", F.col("home_team_id").alias("team_id"), "player_id").distinct()
    return (
        project_leagues(leagues)
        .select("league_alias", "league_id", "league_region")
        .join(team_keys, ["league_alias", "league_id"], "inner")
        .join(player_keys, ["league_alias", "team_id"], "inner")
        .select("league_alias", "league_region", "player_id")
        .distinct()
    )


def player_region_blocks(leagues: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """The rows of the stored region table: each folder's distinct pairs, stacked.

    A pair found in two folders appears twice, once per folder.
    """
    return folder_player_regions(leagues, teams, players).select("league_region", "player_id")


def region_lookup(region_table: DataFrame) -> DataFrame:
    """Distinct (league_region, player_id) pairs over all folders, as the lookups read them."""
    return region_table.select("league_region", F.col("player_id").cast("bigint")).distinct()


def multi_region_players(lookup: DataFrame) -> DataFrame:
    """Players with more than one distinct non-NULL region, regions sorted by code point."""
    return (
        lookup.filter(F.col("league_region").isNotNull())
        .groupBy("player_id")
        .agg(F.array_sort(F.collect_set("league_region")).alias("regions"))
        .select("player_id", F.size("regions").cast("bigint").alias("n_regions"), "regions")
        .filter(F.col("n_regions") > 1)
    )


def orphan_master_records(leagues: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Team and player records the master joins drop: their home league or team is not in their folder."""
    league_keys = leagues.select("league_alias", F.col("league_id").alias("home_league_id")).distinct()
    team_keys = teams.select("league_alias", F.col("team_id").alias("home_team_id")).distinct()
    orphan_teams = teams.join(league_keys, ["league_alias", "home_league_id"], "left_anti").select(
        F.lit("team").alias("kind"),
        "league_alias",
        "record_pos",
        F.col("team_id").alias("record_id"),
        F.col("home_league_id").alias("missing_ref"),
    )
    orphan_players = players.join(team_keys, ["league_alias", "home_team_id"], "left_anti").select(
        F.lit("player").alias("kind"),
        "league_alias",
        "record_pos",
        F.col("player_id").alias("record_id"),
        F.col("home_team_id").alias("missing_ref"),
    )
    return orphan_teams.unionByName(orphan_players)
