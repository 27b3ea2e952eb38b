"""Id handling: global ids are 64-bit signed integers written as decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id(text: Column) -> Column:
    """Decimal text to a 64-bit id after trimming spaces; NULL if it is not one.

    Out-of-range values such as 2^63, empty text and words like 'TBD' give NULL.
    """
    return F.trim(text).try_cast("bigint")


def is_bad_id(text: Column) -> Column:
    """True when the text is present but does not parse as an id."""
    return text.isNotNull() & parse_id(text).isNull()


def entries_have_bad_id(entries: Column) -> Column:
    """True when any key or value of a key/value entry list fails to parse as an id."""
    return F.exists(entries, lambda e: parse_id(e["key"]).isNull() | parse_id(e["value"]).isNull())


def id_map(entries: Column) -> Column:
    """Key/value text entries to map<bigint,bigint>.

    A key given twice keeps its last value, as a dictionary built from the
    entries in file order would. Use only on entries that passed
    `entries_have_bad_id`.
    """
    typed = F.transform(entries, lambda e: F.struct(parse_id(e["key"]).alias("key"), parse_id(e["value"]).alias("value")))
    last_per_key = F.filter(
        typed,
        lambda e, i: ~F.exists(F.slice(typed, i + 2, F.size(typed) + 1), lambda later: later["key"] == e["key"]),
    )
    return F.map_from_entries(last_per_key)
