"""Counts that describe one text: its words, symbols and repetitions."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spikelake.llm.corpus import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
WINDOW = 5
"""Words in a window whose repetition counts."""


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


MEASURES_TYPE = StructType([StructField(name, LongType()) for name in Measures._fields])


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of five found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.fromiter((i for i, w in enumerate(windows) if times[w] > 1), dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    worded = [line for line in lines if line.strip(WHITE_SPACE)]
    return len(worded) - len(set(worded))


def measure(text: str | None) -> Measures:
    """The counts of one text; a null counts as the empty text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
    return Measures(
        n_words=len(words),
        word_chars=len(text) - sum(map(text.count, WHITE_SPACE)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=repeated_lines(text),
        n_repeat_words=repeated_words(words),
    )


@F.pandas_udf(MEASURES_TYPE)
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=Measures._fields, dtype="int64")
