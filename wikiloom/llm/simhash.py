"""SimHash near-duplicates, linked exactly through vantage-point trees.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles, so near copies differ in few bits. Texts with equal
fingerprints are one point; all further work is on distinct fingerprints.

Points are split by their Hamming distance to vantage points: near ones go to
one side, far ones to the other. The upper levels of the tree are fitted on a
bounded sample and deal the points into shards. A point within ``max_bits``
of a boundary also visits the other side, which by the triangle inequality
finds every pair. Inside a shard the same splits go on down to small leaves,
whose pairs are compared. A shard returns the groups that it found, not their
pairs; groups that share a point in several shards are joined at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.llm.graph import components
from wikiloom.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
# Fingerprints that fit the upper levels of the tree, and points of a shard.
SAMPLE_ROWS = 16384
SHARD_ROWS = 16384
LEAF_ROWS = 128
HASH_SEED = 42


def fingerprint(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's runs of ``n`` words (one run of all, if
    there are fewer), repeats included; zero without words. Words are split
    at ASCII white space and A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(n)]) if len(words) >= n else [words]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), HASH_SEED) for run in runs])
    bits = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(bits), 1 << 16):
        ones += np.unpackbits(bits[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): each document's fingerprint as a signed 64-bit integer."""
    @pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, n) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", fp(F.col("text")).alias("fp"))


def distance(points: np.ndarray, to) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def fit_vantage_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """(vantage point, radius) of each inner node of a binary tree, in heap
    order: the children of node i are 2i+1 (within the radius) and 2i+2."""
    rng, nodes, held = np.random.default_rng(7), [], {0: sample}
    for at in range((1 << depth) - 1):
        points = held.pop(at)
        pick = points if len(points) else sample
        vantage = pick[rng.integers(len(pick))]
        d = distance(points, vantage)
        radius = int(np.median(d)) if len(points) else 32
        nodes.append((int(vantage), radius))
        held[2 * at + 1], held[2 * at + 2] = points[d <= radius], points[d > radius]
    return nodes


def route(points: np.ndarray, nodes: list[tuple[int, int]], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that holds, or with ``slack`` may hold,
    points within ``slack`` bits of the row's."""
    rows, at = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
    for level in range((len(nodes) + 1).bit_length() - 1):
        vantage = np.array([v for v, _ in nodes], dtype=np.uint64)[at]
        radius = np.array([r for _, r in nodes])[at]
        d = distance(points[rows], vantage).astype(np.int64)
        near, far = d <= radius + slack, d > radius - slack
        rows = np.concatenate([rows[near], rows[far]])
        at = np.concatenate([2 * at[near] + 1, 2 * at[far] + 2])
    return rows, at - len(nodes)


class _Groups:
    """Disjoint sets of row numbers."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.parent[max(x, y)] = min(x, y)


def link_points(points: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """The smallest row number of each row's group, where rows within
    ``max_bits`` of a home row are linked to it."""
    groups, rng = _Groups(len(points)), np.random.default_rng(11)
    todo = [(np.flatnonzero(home), np.arange(len(points)))]
    while todo:
        own, asking = todo.pop()
        if len(own) > LEAF_ROWS:
            # The most even split of a few vantage points.
            best = None
            for v in points[rng.choice(own, 4)]:
                d = distance(points[own], v)
                radius = int(np.median(d))
                even = max((d <= radius).mean(), (d > radius).mean())
                if best is None or even < best[0]:
                    best = even, v, radius, d
            even, v, radius, d = best
            far = distance(points[asking], v).astype(np.int64)
            near_ask, far_ask = asking[far <= radius + max_bits], asking[far > radius - max_bits]
            if even < 0.9 and len(near_ask) + len(far_ask) < 1.9 * len(asking):
                todo += [(own[d <= radius], near_ask), (own[d > radius], far_ask)]
                continue
        step = max(1, (1 << 21) // max(1, len(own)))
        for i in range(0, len(asking), step):
            part = asking[i:i + step]
            a, b = np.nonzero(distance(points[part][:, None], points[own][None, :]) <= max_bits)
            a, b = part[a], own[b]
            groups.join(a[a != b], b[a != b])
    return np.array([groups.root(i) for i in range(len(points))], dtype=np.int64)


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(doc_id, fp, component_id) for every document: its fingerprint and the
    smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits, its own included.

    Needs doc_id (an integer) and text; other columns are ignored. Null, empty
    and blank texts have fingerprint zero and are linked like others. Repeated
    doc_ids keep a row each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = staged(with_fingerprints(docs, n), "fingerprints")
    points = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "points")
    count = points.count()
    depth = max(0, math.ceil(math.log2(max(1, count / shard_rows))))
    rows = points.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE_ROWS).collect() if depth else []
    nodes = fit_vantage_tree(np.array([r["fp"] for r in rows], dtype=np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy().astype(np.int64)
            home = np.zeros(len(fp), dtype=np.int64)
            row, leaf = route(fp.view(np.uint64), nodes, 0)
            home[row] = leaf
            row, leaf = route(fp.view(np.uint64), nodes, max_bits)
            yield pd.DataFrame({"shard": leaf, "fp": fp[row], "home": home[row] == leaf})

    def search(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fp", ignore_index=True)
        fp = shard["fp"].to_numpy()
        root = link_points(fp.view(np.uint64), shard["home"].to_numpy(), max_bits)
        linked = np.bincount(root, minlength=len(fp))[root] > 1
        # A group is named by its shard and first row.
        return pd.DataFrame({"fp": fp[linked], "part": (key[0] << 32) + root[linked]})

    parts = staged(points.select("fp").mapInPandas(deal, "shard long, fp long, home boolean")
                   .groupBy("shard").applyInPandas(search, "fp long, part long"), "groups")
    # Shards' groups that share a point are one.
    first = parts.groupBy("fp").agg(F.min("part").alias("a"))
    whole = components(parts.join(first, "fp").select("a", F.col("part").alias("b")).distinct())
    member = staged(first.join(whole, F.col("a") == F.col("node")).select("fp", "component"), "members")
    smallest = staged(member.join(points, "fp").groupBy("component")
                      .agg(F.min("first_id").alias("linked_id")), "smallest")
    linked = member.join(smallest, "component").select("fp", "linked_id")
    classes = staged(points.join(linked, "fp", "left").select(
        "fp", F.coalesce("linked_id", "first_id").alias("component_id")), "classes")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
