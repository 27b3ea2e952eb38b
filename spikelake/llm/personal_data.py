"""Personal data in text: patterns propose spans, checksums and ranges confirm them, nearby words adjust the score.

Everything is built-in column functions. Spans are counted in code points of
the whole text, from 0, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import text_of

CONTEXT_CHARS = 40
"""How far before or after a span a context word may stand."""

NEAR_MATCHES = CONTEXT_CHARS // 5
"""Other matches that the context can reach over: none is shorter than a@b.c."""

CHUNK = 256
"""Matches that are placed in one go; long texts take several."""


def _digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def _always(_: Column) -> Column:
    return F.lit(True)


def parts_in_range(address: Column) -> Column:
    """Every part of a dotted address is at most 255."""
    return F.forall(F.split(address, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn checksum is 0."""
    digits = _digits(value)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def mod_97(value: Column) -> Column:
    """The check digits of an international bank account number fit."""
    bare = F.translate(value, " ", "")
    turned = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("([A-Z0-9])")), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    """Words that raise the score by 0.4, as a pattern."""
    hint: str | None = None
    """A character without which the pattern cannot match."""


SURE = 0.5
"""Score from which a span counts."""

BASE_KINDS = (
    # Repetitions are possessive, and a match starts at the start of a run, so that long runs cost linear time.
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always, 0.9, "mail|contact", "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", parts_in_range, 0.6, "address|server|host|ip"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){11,}+", luhn, 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|call|tel|mobile", "+"),
)
EXTRA_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+\b", mod_97, 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", _always, 0.2, "ssn|social security"),
)
KINDS = (*BASE_KINDS, *EXTRA_KINDS)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ends(text: Column) -> Column:
    """The text without what is too far from both its ends to be context."""
    both = F.concat(F.left(text, F.lit(CONTEXT_CHARS)), F.right(text, F.lit(CONTEXT_CHARS)))
    return F.when(F.length(text) > 2 * CONTEXT_CHARS, both).otherwise(text)


def _in_context(values: Column, parts: Column) -> Column:
    """Every match with gap and size (code points before it and in it) and context, from the parts of text between matches."""

    def joined(parts: Column, ends: Column, runs: Column) -> Column:
        def match(value: Column, i: Column) -> Column:
            earlier = F.slice(runs, F.greatest(i - NEAR_MATCHES, F.lit(0)) + 1, F.least(i, F.lit(NEAR_MATCHES)))
            before = F.right(F.concat(F.array_join(earlier, ""), F.get(ends, i)), F.lit(CONTEXT_CHARS))
            after = F.left(F.array_join(F.slice(runs, i + 2, F.lit(NEAR_MATCHES + 1)), ""), F.lit(CONTEXT_CHARS))
            context = F.lower(F.concat_ws("\n", before, after))
            return F.struct(value.alias("value"), F.length(F.get(parts, i)).alias("gap"), F.length(value).alias("size"), context.alias("context"))

        return F.transform(values, match)

    def runs(ends: Column) -> Column:
        return F.zip_with(ends, values, lambda end, value: F.concat(end, F.coalesce(_ends(value), F.lit(""))))

    return _bind(parts, lambda p: _bind(F.transform(p, _ends), lambda e: _bind(runs(e), lambda r: joined(p, e, r))))


def _starts(lengths: Column) -> Column:
    """Start of every match, from an array of structs gap and size (code points before it and in it)."""
    state = "struct<at:int,starts:array<int>>"
    longs = "struct<at:int,starts:array<array<int>>>"

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        return F.struct((start + x["size"]).alias("at"), F.array_append(acc["starts"], start).alias("starts"))

    def chunk(acc: Column, first: Column) -> Column:
        empty = F.struct(acc["at"].alias("at"), F.array().cast("array<int>").alias("starts")).cast(state)
        placed = F.aggregate(F.slice(lengths, first, F.lit(CHUNK)), empty, place)
        return _bind(placed, lambda p: F.struct(p["at"].alias("at"), F.array_append(acc["starts"], p["starts"]).alias("starts")))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("starts")).cast(longs)
    return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(lengths), F.lit(CHUNK)), none, chunk, lambda acc: acc["starts"]))


SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _judge(rank: int, kind: Kind) -> Callable[[Column, Column], Column]:
    """Turns a match and its start into a span, or null if it isn't confirmed."""

    def span(x: Column, start: Column) -> Column:
        score = F.lit(kind.score) + F.when(x["context"].rlike(kind.context), 0.4).otherwise(0.0)
        fields = F.struct(start, F.lit(rank), start + x["size"], F.lit(kind.name), F.least(score, F.lit(1.0)))
        return F.when(kind.confirm(x["value"]) & (score >= SURE), fields.cast(SPAN))

    return span


def find(docs: DataFrame) -> DataFrame:
    """Adds personal_data: every confirmed span of the text, by start and then kind.

    A span has start, rank (of its kind), end, kind and score. Spans of one
    kind never overlap; those of different kinds may. Null and empty texts have
    none; repeated rows are searched each on their own. A column of documents
    named personal_data is replaced.
    """
    names = [c for c in docs.columns if c != "personal_data"]
    text = F.col("doc.text")
    found = docs.select(F.struct(*names).alias("doc"))
    none = F.array().cast("array<string>")
    for k in KINDS:
        matches = F.regexp_extract_all(text_of("doc.text"), F.lit(k.pattern), F.lit(0))
        found = found.withColumn(k.name, F.when(text.contains(k.hint), matches).otherwise(none) if k.hint else matches)
    for k in KINDS:
        # what stands between the matches tells where they are
        found = found.withColumn(k.name, F.when(F.size(k.name) > 0, _in_context(F.col(k.name), F.split(text, k.pattern, -1))))
    for rank, k in enumerate(KINDS):
        spans = F.filter(F.zip_with(k.name, _starts(F.col(k.name)), _judge(rank, k)), lambda s: s.isNotNull())
        found = found.withColumn(k.name, F.when(F.col(k.name).isNotNull(), spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return found.select("doc.*", F.sort_array(F.concat(*(k.name for k in KINDS))).alias("personal_data"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
