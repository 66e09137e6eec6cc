"""Periodic runs of words: passages that repeat a phrase over and over.

A run is a stretch of words that equal the words one period later, as long as
it goes. Runs are found by internal pattern matching. For every length 2^k,
blocks start at every half length; a run whose period fits into the block holds
a block with its next copy one period on. So each block asks for its nearest
copy in the window right after it. Copies in that window lie one period apart,
and the first gives a candidate, which is extended as far as it goes.

The copies of a block are neighbours in the suffix array, and a wavelet tree
over the array finds the first that starts after the block. Many texts are
searched at once in numpy: they are put one after another, each closed by a mark
that occurs nowhere else, so that no run leaves its text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.llm.texthash import slices

MIN_WORDS = 6
MIN_REPEATS = 4        # the search relies on at least this many


class SuccessorTree:
    """A wavelet tree over a permutation, for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.n, self.levels = len(values), []
        for bit in reversed(range(self.n.bit_length())):
            is_one = (values >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(is_one)])
            self.levels.append((bit, ones, self.n - ones[-1]))
            values = np.concatenate([values[~is_one], values[is_one]])

    def after(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The smallest value above ``x`` at places low..high-1, or n."""
        x = x + 1
        # How many of the values are smaller than x, then the next one.
        smaller, a, b = np.zeros_like(x), low, high
        for bit, ones, zeros in self.levels:
            a1, b1, is_one = ones[a], ones[b], (x >> bit & 1).astype(bool)
            smaller += is_one * (b - a - b1 + a1)
            a, b = np.where(is_one, zeros + a1, a - a1), np.where(is_one, zeros + b1, b - b1)
        none = smaller >= high - low
        left, a, b, value = np.where(none, 0, smaller), low, high, np.zeros_like(x)
        for bit, ones, zeros in self.levels:
            a1, b1 = ones[a], ones[b]
            n_zero = b - a - b1 + a1
            is_one = left >= n_zero
            left = left - is_one * n_zero
            value |= is_one.astype(value.dtype) << bit
            a, b = np.where(is_one, zeros + a1, a - a1), np.where(is_one, zeros + b1, b - b1)
        return np.where(none, self.n, value)


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(the suffix array; per k, the place in it of the first suffix that
    shares 2^k symbols with each), up to the k at which all suffixes differ."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_ = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_[1:] != sorted_[:-1]]))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    ranks, size = [rank], 1
    while True:
        # Only suffixes that share all symbols so far are sorted further.
        shared = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(shared):
            return order, ranks
        key = rank[shared] * (n + 1) + np.append(rank + 1, np.zeros(size, dtype=np.int64))[shared + size]
        by_key = np.argsort(key)
        shared, key = shared[by_key], key[by_key]
        group = rank[shared]
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = group + np.arange(len(group)) - np.repeat(begins, np.diff(np.append(begins, len(group))))
        order[place] = shared
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        rank = rank.copy()
        rank[shared] = np.repeat(place[begins], np.diff(np.append(begins, len(key))))
        ranks.append(rank)
        size *= 2


def runs_of(symbols: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of every run, by start, then period. The last
    symbol must occur once."""
    order, ranks = suffix_order(symbols)
    found, tree = [], None
    for k in range(2, len(ranks) - 1):
        block = np.arange(0, len(symbols), 1 << k - 1)
        low = ranks[k][block]
        high = low + np.bincount(ranks[k], minlength=len(symbols))[low]
        several = high - low > 1
        if not several.any():
            continue
        tree = tree or SuccessorTree(order)
        block = block[several]
        period = tree.after(low[several], high[several], block) - block
        near = period <= 1 << k
        found.append(np.stack([block[near], period[near]]))
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    at, period = np.concatenate(found, axis=1)
    # Words equal to those one period on, to the right and to the left.
    right, left = np.zeros_like(at), np.zeros_like(at)
    for k in reversed(range(len(ranks) - 1)):
        rank = ranks[k]
        right += (rank[at + right] == rank[at + period + right]).astype(np.int64) << k
        start = at - left - (1 << k)
        left += ((start >= 0) & (rank[start] == rank[np.maximum(start, 0) + period])).astype(np.int64) << k
    runs = np.stack([at - left, left + right + period, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(min_words, min_repeats * period)][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def search(texts: Sequence[str | None], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
           ) -> tuple[list[np.ndarray], list[str]]:
    """Per text its runs, and its words without the repeats, joined by spaces."""
    words = [(t or "").encode().split() for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    flat: list[bytes | int] = []
    for i, w in enumerate(words):
        flat += w
        flat.append(i)         # the mark that closes the text
    runs = runs_of(pd.factorize(np.array(flat, dtype=object))[0].astype(np.int64), min_words, min_repeats)
    change = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeats = np.cumsum(change) > 0
    owner = np.searchsorted(ends, runs[:, 0], "right")
    first = np.searchsorted(owner, np.arange(len(words) + 1))
    by_text, collapsed = [], []
    for i, w in enumerate(words):
        start, own = ends[i] - len(w) - 1, runs[first[i]:first[i + 1]]
        by_text.append(own - [start, 0, 0])
        collapsed.append(b" ".join([x for x, gone in zip(w, repeats[start:]) if not gone] if len(own) else w).decode())
    return by_text, collapsed


def find_runs(docs: DataFrame, column: str = "repeats", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with a struct column (replacing one of that name): ``runs``, an
    array of (start, length, period) in words, and ``collapsed``, the text
    with one period of each run left.

    Words are what ASCII white space separates. A run has at least
    ``min_words`` words and ``min_repeats`` (4 or more) times its smallest
    period; runs are ordered by start, then period. Null and empty texts have
    no runs and an empty ``collapsed``. Whole texts are searched; a worker holds
    about 500 bytes for each word of the longest one.
    """
    if min_repeats < 4 or min_words < 6:
        raise ValueError("runs have 6 words and 4 repeats at least")

    @pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        runs: list[np.ndarray] = []
        collapsed: list[str] = []
        for a, b in slices(texts):
            some = search(texts.iloc[a:b].tolist(), min_words, min_repeats)
            runs += some[0]
            collapsed += some[1]
        return pd.DataFrame({**{name: [r[:, i] for r in runs] for i, name in enumerate(("starts", "lengths", "periods"))},
                             "collapsed": collapsed})

    found = docs.withColumn(column, find(F.col("text")))
    runs = F.arrays_zip(*[F.col(column)[f"{name}s"].alias(name) for name in ("start", "length", "period")])
    return found.withColumn(column, F.struct(runs.alias("runs"), F.col(column)["collapsed"].alias("collapsed")))
