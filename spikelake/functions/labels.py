"""Two-way labels and name formatting used by the master data and lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def is_active(status: Column) -> Column:
    """True only for the exact status 'active'; other spellings and NULL are False."""
    return F.coalesce(status == F.lit("active"), F.lit(False))


def side(team_num: Column, attacking_team: Column) -> Column:
    """'A' for the attacking team of a round, 'D' for any other team."""
    return F.when(team_num == attacking_team, F.lit("A")).otherwise(F.lit("D"))


def team_role(team_mode: Column) -> Column:
    """Side code spelled out for readers: 'attacking team' for 'A', else 'defending team'."""
    return F.when(team_mode == F.lit("A"), F.lit("attacking team")).otherwise(F.lit("defending team"))


def kill_flag(kill_event: Column) -> Column:
    """1 if the hit killed its victim, else 0."""
    return F.when(kill_event, F.lit(1)).otherwise(F.lit(0))
