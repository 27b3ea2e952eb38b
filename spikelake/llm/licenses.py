"""License notices in text, retrieved by MinHash bands over overlapping windows and confirmed by shingle containment.

A text is cut into windows of WINDOW shingles, each half over the next. Its bands
are the smallest and the largest hash of its shingles under each of several hash
functions. A notice has the bands of each of its own stretches of that length. A
window that shares a third of all its and a stretch's shingles with that stretch
has each band in common with chance 1/3, and 16 bands miss it once in 650 times; at
half of them it is once in 65,000. Several windows lie on all but the shortest
notices. Around every place that a band points to, the notice's shingles are then
counted exactly. Everything is built-in column functions.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import text_of

SHINGLE_WORDS = 5

WINDOW = 8
STEP = WINDOW // 2
SHIFTS = range(0, 40, 5)
"""Each hash function orders shingles by their hash from another bit on."""

MIN_CONTAINED = 80
"""Per cent of a notice's shingles that a match has."""

ONE_WORD_FROM = 2 * SHINGLE_WORDS
"""Notices with so many shingles also match with one changed word, which breaks up to five of them."""

NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "All rights reserved": ["All rights reserved"],
}
"""Sentences by which a text states its license."""

INDEX_TYPE = "array<struct<license:string,shingles:array<bigint>,needed:int,bands:array<bigint>>>"


def needed(distinct: int) -> int:
    """How many of a notice's distinct shingles a match has."""
    share = -(-distinct * MIN_CONTAINED // 100)
    return min(share, distinct - SHINGLE_WORDS) if distinct >= ONE_WORD_FROM else share


def _hashed(docs: DataFrame, text: Column) -> DataFrame:
    """Adds words (hashes of the runs of a-z and 0-9) and shingles (of five words each, by position)."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    hashed = docs.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)
    shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS))))
    return hashed.withColumn("shingles", F.when(F.size("words") >= SHINGLE_WORDS, shingles).otherwise(F.array().cast("array<long>")))


def _starts(step: int) -> Column:
    """Where windows begin, at every so many shingles; the last one reaches the end."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("shingles") - WINDOW + step - 1, F.lit(0)), F.lit(step))
    return F.when(F.size("shingles") > 0, starts).otherwise(F.array().cast("array<int>"))


def _stretch(first: Column, n: Column) -> Column:
    """So many shingles from one on, fewer at the end of the text. Unlike a slice, it does not copy the whole array first."""
    last = F.least(first + n, F.size("shingles")) - 1
    return F.transform(F.sequence(first, last), lambda i: F.get("shingles", i))


def _from_bit(hashes: Column, bits: int) -> Column:
    return F.transform(hashes, lambda h: F.shiftleft(h, bits))


def _bands(at: Column) -> Column:
    """The bands of the window that begins there."""
    inside = _stretch(at, F.lit(WINDOW))
    return F.array(*(end(_from_bit(inside, bits)) for bits in SHIFTS for end in (F.array_min, F.array_max)))


def _hits(known: Sequence[Sequence[int]]) -> Column:
    """Where the windows begin that have a known band. Every hash function goes over the text once."""

    def under(bits: int, smallest: Sequence[int], largest: Sequence[int]) -> Column:
        def is_known(hashes: Column, at: Column) -> Column:
            inside = [F.get(hashes, at + i) for i in range(WINDOW)]
            return F.least(*inside).isin(smallest) | F.greatest(*inside).isin(largest)

        hashes = F.array(_from_bit(F.col("shingles"), bits))
        return F.flatten(F.transform(hashes, lambda of_text: F.filter(_starts(STEP), lambda at: is_known(of_text, at))))

    return F.array_distinct(F.flatten(F.array(*(under(bits, *known[2 * i : 2 * i + 2]) for i, bits in enumerate(SHIFTS)))))


def _match(start: Column, end: Column, name: Column, contained: Column) -> Column:
    return F.struct(start, end, name, contained).cast("struct<start:int,end:int,license:string,contained:double>")


def _short_notice(name: str, words: Sequence[int]) -> Column:
    """Matches of a notice too short for bands, which has to stand there as a whole."""

    def here(at: Column) -> Column:
        return functools.reduce(Column.__and__, [F.get("words", at + i) == w for i, w in enumerate(words)])

    places = F.filter(F.transform("words", lambda w, i: F.when(w == words[0], i)), lambda i: i.isNotNull())
    return F.transform(F.filter(places, here), lambda i: _match(i, i + len(words), F.lit(name), F.lit(1.0)))


def _candidates(index: Column) -> Column:
    """Notices of the index that a window shares a band with, and where each would begin."""

    def begin(at: Column, notice: Column) -> Column:
        """The place of the notice's first shingle, from a shingle that the window shares with it."""
        inside = _stretch(at, F.lit(WINDOW))
        places = F.transform(inside, lambda h, i: F.when(F.array_contains(notice["shingles"], h), at + i + 1 - F.array_position(notice["shingles"], h)))
        return F.get(F.filter(places, lambda p: p.isNotNull()), F.lit(0)).cast("int")

    def of_window(at: Column, bands: Column) -> Column:
        begins = F.transform(index, lambda t, i: F.when(F.arrays_overlap(t["bands"], bands), F.struct(i.alias("notice"), begin(at, t).alias("begin"))))
        return F.filter(begins, lambda c: c["begin"].isNotNull())

    windows = F.transform("hits", lambda at: F.struct(at.alias("at"), _bands(at).alias("bands")))
    return F.array_distinct(F.flatten(F.transform(windows, lambda w: of_window(w["at"], w["bands"]))))


def _confirmed(index: Column) -> Column:
    """Exact containment of each candidate, in a stretch a quarter longer than the notice on either side."""

    def stretch(c: Column) -> Column:
        notice = F.get(index, c["notice"])
        n = F.size(notice["shingles"])
        first = F.greatest(c["begin"] - F.floor(n / 4), F.lit(0)).cast("int")
        inside = _stretch(first, (n + 2 * F.floor(n / 4)).cast("int"))
        places = F.filter(F.transform(inside, lambda h, i: F.when(F.array_contains(notice["shingles"], h), first + i)), lambda i: i.isNotNull())
        found = F.size(F.array_intersect(notice["shingles"], inside))
        match = _match(F.array_min(places), F.array_max(places) + SHINGLE_WORDS, notice["license"], found / F.size(F.array_distinct(notice["shingles"])))
        return F.when(found >= notice["needed"], match)

    return F.array_distinct(F.filter(F.transform("candidates", stretch), lambda m: m.isNotNull()))


def find(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Adds licenses: every notice in the text with start and end (in words), license and contained (share of shingles).

    A notice of 14 words or more is found with any one word changed, a longer one
    with a fifth of its shingles missing; of notices of different licenses at one
    place, the one with the larger share counts. Notices of fewer than eight words
    have to stand there unchanged. Full license texts can be given as notices.

    Words are runs of a-z and 0-9, whatever their case. Null and empty texts
    have none; repeated rows are scanned each on their own. A column of
    documents named licenses is replaced.
    """
    listed = [(name, notice) for name, texts in notices.items() for notice in texts]
    rows = _hashed(docs.sparkSession.createDataFrame(listed, "name string, notice string"), F.col("notice"))
    known = rows.select("name", "words", "shingles", F.transform(_starts(1), _bands).alias("bands")).collect()
    long = [r for r in known if len(r.shingles) >= STEP]
    short = [_short_notice(r.name, r.words) for r in known if r.words and len(r.shingles) < STEP]
    entries = [
        {"license": r.name, "shingles": r.shingles, "needed": needed(len(set(r.shingles))), "bands": sorted({b for w in r.bands for b in w})} for r in long
    ]
    index = F.from_json(F.lit(json.dumps(entries)), INDEX_TYPE)
    bands = [sorted({w[i] for r in long for w in r.bands}) for i in range(2 * len(SHIFTS))]

    names = [c for c in docs.columns if c != "licenses"]
    rows = _hashed(docs.select(F.struct(*names).alias("doc")), text_of("doc.text"))
    rows = rows.withColumn("hits", _hits(bands))
    rows = rows.withColumn("candidates", F.when(F.size("hits") > 0, _candidates(index)))
    rows = rows.withColumn("matches", F.coalesce(_confirmed(index), F.array()))

    def is_best(m: Column) -> Column:
        overlaps = F.filter("matches", lambda o: (o["license"] != m["license"]) & (o["start"] < m["end"]) & (m["start"] < o["end"]))
        return ~F.exists(overlaps, lambda o: o["contained"] > m["contained"])

    return rows.select("doc.*", F.array_sort(F.array_distinct(F.concat(F.filter("matches", is_best), *short))).alias("licenses"))
