"""Hashing the words and shingles of many texts at once, in numpy.

Words are runs of ASCII letters and digits and of any character outside
ASCII; A-Z count as a-z. A word's hash is a polynomial of its bytes, mixed;
equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
SLICE_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = 1024


def slices(texts: pd.Series, chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``chars`` characters each, so that the
    arrays built for them stay small; a longer text is a range of its own."""
    start = held = 0
    for i, size in enumerate(len(t) if t else 0 for t in texts):
        if held and held + size > chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of its text), in order."""
    data = [t.encode().lower() + b" " for t in texts]
    raw = np.frombuffer(b" " + b"".join(data), dtype=np.uint8)
    table = np.zeros(256, dtype=bool)
    table[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
    inside = table[raw]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = ends - starts
    powers = np.cumprod(np.full(_POWERS, _BASE, dtype=np.uint64))
    letters = raw[inside].astype(np.uint64) + np.uint64(1)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    h = np.add.reduceat(letters * powers[place % _POWERS], first)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    bounds = np.cumsum([1, *map(len, data)])
    return h, np.searchsorted(bounds, starts, "right") - 1


def shingle_hashes(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``n`` words within a text, index of its text)."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(m, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + words[i:i + m]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    whole = text[:m] == text[n - 1:]
    return h[whole], text[:m][whole]
