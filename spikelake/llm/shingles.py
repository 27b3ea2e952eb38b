"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import functools

import numpy as np

SHINGLE_WORDS = 5

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, dtype=np.uint64)]), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles, A-Z lower-cased.

    Fewer words form one shingle; a text without words has none. The hash of a
    shingle is that of its bytes, words joined by one space, from the difference
    of two prefix sums of a polynomial modulo 2**64.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    size = 1 << max(12, int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(BASE, size)[: len(data)], dtype=np.uint64)])
    ends = np.flatnonzero(data == 0x20)
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique(mixed((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts]))
