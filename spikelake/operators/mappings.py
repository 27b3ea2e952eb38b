"""Game mapping records: validation, typing and repeat detection.

A mapping record links a game file (platform game id) to its esports game id,
its tournament and two maps from in-game team and player numbers to global ids.
Only the first record of each game (lowest record_pos in its folder) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelake.functions.ids import entries_have_bad_id, id_map, is_bad_id, parse_id

MAPPING_FIELDS = ("esports_game_id", "tournament_id", "team_mapping", "participant_mapping")
GAME_KEY = ("league_alias", "platform_game_id")


def _first_null_field() -> Column:
    expr = F.lit(None).cast("string")
    for name in reversed(MAPPING_FIELDS):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def _first_bad_field() -> Column:
    checks = {
        "esports_game_id": is_bad_id(F.col("esports_game_id")),
        "tournament_id": is_bad_id(F.col("tournament_id")),
        "team_mapping": entries_have_bad_id(F.col("team_mapping")),
        "participant_mapping": entries_have_bad_id(F.col("participant_mapping")),
    }
    expr = F.lit(None).cast("string")
    for name in reversed(MAPPING_FIELDS):
        expr = F.when(checks[name], F.lit(name)).otherwise(expr)
    return expr


def validate_mappings(raw: DataFrame) -> DataFrame:
    """Every mapping record with `reason` and `field` (both NULL when it is usable).

    reason is 'malformed_mapping' when a field is NULL (field = the first NULL
    one) and 'invalid_mapping' when an id, map key or map value is not a 64-bit
    integer (field = the first failing one).
    """
    null_field = _first_null_field()
    bad_field = _first_bad_field()
    return raw.withColumn("_null", null_field).withColumn(
        "reason",
        F.when(F.col("_null").isNotNull(), F.lit("malformed_mapping")).when(
            bad_field.isNotNull(), F.lit("invalid_mapping")
        ),
    ).withColumn("field", F.coalesce(F.col("_null"), bad_field)).drop("_null")


def invalid_mappings(raw: DataFrame) -> DataFrame:
    """Every record, repeats included, that cannot be used, with reason and first failing field."""
    return validate_mappings(raw).filter(F.col("reason").isNotNull()).select(
        "league_alias", "record_pos", "platform_game_id", "reason", "field"
    )


def first_mapping_records(raw: DataFrame) -> DataFrame:
    """The first record (lowest record_pos) of each folder and platform game id.

    Aggregates with min_by, which combines map-side, so a game repeated many
    times never sends all its records to one task.
    """
    fields = [c for c in raw.columns if c not in GAME_KEY]
    return (
        raw.groupBy(*GAME_KEY)
        .agg(F.min_by(F.struct(*fields), F.col("record_pos")).alias("_first"))
        .select(*GAME_KEY, "_first.*")
    )


def typed_first_mappings(raw: DataFrame) -> DataFrame:
    """First record per game with typed ids and maps, plus its validation `reason`.

    Ids and maps are NULL when the record is not valid.
    """
    checked = validate_mappings(first_mapping_records(raw))
    ok = F.col("reason").isNull()
    return checked.select(
        "league_alias",
        "platform_game_id",
        "record_pos",
        F.when(ok, parse_id(F.col("esports_game_id"))).alias("esports_game_id"),
        F.when(ok, parse_id(F.col("tournament_id"))).alias("tournament_id"),
        F.when(ok, id_map(F.col("team_mapping"))).alias("team_mapping"),
        F.when(ok, id_map(F.col("participant_mapping"))).alias("participant_mapping"),
        "reason",
    )


def typed_mappings(raw: DataFrame) -> DataFrame:
    """One usable typed mapping per game: games whose first record is valid."""
    return typed_first_mappings(raw).filter(F.col("reason").isNull()).drop("reason")


def repeated_mappings(raw: DataFrame) -> DataFrame:
    """Records that repeat an earlier record of the same game, and whether they are identical.

    Fields are compared null-safely; map entries are compared in stored order.
    """
    compared = [c for c in MAPPING_FIELDS]
    first = first_mapping_records(raw).select(
        *GAME_KEY, F.col("record_pos").alias("first_record_pos"), *[F.col(c).alias(f"_first_{c}") for c in compared]
    )
    identical = F.lit(True)
    for c in compared:
        identical = identical & F.col(c).eqNullSafe(F.col(f"_first_{c}"))
    return (
        raw.join(first, list(GAME_KEY), "inner")
        .filter(F.col("record_pos") != F.col("first_record_pos"))
        .select(*GAME_KEY, "record_pos", "first_record_pos", identical.alias("identical"))
    )
