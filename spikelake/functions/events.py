"""Column expressions that decode one raw game event and its file path."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys present in every event object besides the one that names the event type.
ENVELOPE_KEYS = ("metadata", "platformGameId")

# Event types the feed repeats many times per second and the statistics never read.
NOISE_EVENTS = ("snapshot", "observerTarget")


def game_file_keys(path: Column) -> list[Column]:
    """league_alias, year and platform_game_id of a game file path; NULLs if it is not one.

    Plain string functions (split on '/', suffix tests) instead of a regex per
    key, since every event row carries its file's path.
    """
    parts = F.split(path, "/")
    file_name = F.try_element_at(parts, F.lit(-1))
    year = F.try_element_at(parts, F.lit(-2)).try_cast("int")
    match = (
        (F.try_element_at(parts, F.lit(-3)) == F.lit("games"))
        & year.isNotNull()
        & (file_name.endswith(".json") | file_name.endswith(".json.gz"))
        & (F.size(parts) >= 4)
    )
    return [
        F.when(match, F.try_element_at(parts, F.lit(-4))).alias("league_alias"),
        F.when(match, year).alias("year"),
        F.when(match, F.substring_index(file_name, ".json", 1)).alias("platform_game_id"),
    ]


def event_name(fields: Column) -> Column:
    """First key, in text order, that is neither metadata nor platformGameId.

    array_except keeps the order of its first argument and runs in generated
    code, unlike a lambda filter.
    """
    return F.get(F.array_except(F.map_keys(fields), F.array(*[F.lit(k) for k in ENVELOPE_KEYS])), 0)


def game_file_filter(path: Column, leagues=None, years=None) -> Column:
    """True for game file paths of the given folders and years (all when None), with one regex."""
    alias = "[^/]+" if leagues is None else "(?:" + "|".join(re.escape(a) for a in leagues) + ")"
    year = "[0-9]+" if years is None else "(?:" + "|".join(str(int(y)) for y in years) + ")"
    return path.rlike(f"(?:^|/){alias}/games/{year}/[^/]+\\.json(?:\\.gz)?$")


def round_half_even(value: Column) -> Column:
    """Round a damage value to an integer, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(value, 0).cast("bigint")


def unwrap_values(items: Column) -> Column:
    """[{value: n}, ...] to [n, ...]."""
    return F.transform(items, lambda item: item["value"])
