"""Exact top-k by inner product with a KD-tree in every shard.

Vectors are hashed into shards of bounded size. A shard's tree splits at the
median of its widest dimension, so it stays balanced even when many vectors
are equal, and keeps a tight box around the vectors of each leaf. The largest
inner product that a box allows bounds its leaf: a query visits leaves from
the best bound down and stops when no box can beat its kth score.

A query first searches the shard that it is hashed to. The kth score found
there travels with it to the other shards, where most leaves fall below it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.session import staged

SHARD_ROWS = 16384
QUERY_ROWS = 65536
LEAF_ROWS = 128
_NONE = np.iinfo(np.int64).max
_LOW = np.iinfo(np.int64).min


def usable(vector: str) -> Column:
    """Neither null nor holding a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def scaled(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x), x as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


class Tree:
    """Leaves of a balanced KD-tree over integer vectors, with their boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.leaves, todo = [], [np.argsort(ids, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) <= leaf_rows:
                self.leaves.append(np.sort(rows))
                continue
            widest = np.argmax(np.ptp(vectors[rows], axis=0))
            half = len(rows) // 2
            order = rows[np.argpartition(vectors[rows, widest], half)]
            todo += [order[:half], order[half:]]
        self.ids, self.vectors = ids, vectors
        self.low = np.stack([vectors[r].min(axis=0) for r in self.leaves])
        self.high = np.stack([vectors[r].max(axis=0) for r in self.leaves])
        self.first_id = np.array([ids[r].min() for r in self.leaves])

    def search(self, qids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray, kth_id: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the best ``k`` per query, padded, among vectors of
        another id that beat the score ``kth`` (ties: the id ``kth_id``)."""
        n = len(queries)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        ids, scores = np.full((n, k), _NONE), np.full((n, k), _LOW)
        kth, kth_id = kth.copy(), kth_id.copy()
        active = np.arange(n)
        for turn in range(len(self.leaves)):
            leaf = order[active, turn]
            bound = bounds[active, leaf]
            # Bounds only fall from here on; a tie may still hold a smaller id.
            active, leaf, bound = (x[bound >= kth[active]] for x in (active, leaf, bound))
            if not len(active):
                break
            open_ = (bound > kth[active]) | (self.first_id[leaf] < kth_id[active])
            for at in np.unique(leaf[open_]):
                q, rows = active[open_ & (leaf == at)], self.leaves[at]
                s = (queries[q] @ self.vectors[rows].T).astype(np.int64)
                own = self.ids[rows][None, :]
                better = ((s > kth[q, None]) | (s == kth[q, None]) & (own < kth_id[q, None])) & (own != qids[q, None])
                hit = better.any(axis=1)
                q, s, better = q[hit], s[hit], better[hit]
                if not len(q):
                    continue
                s = np.concatenate([scores[q], np.where(better, s, _LOW)], axis=1)
                i = np.concatenate([ids[q], np.where(better, own, _NONE)], axis=1)
                best = np.lexsort((i, -(s + 1)), axis=1)[:, :k]
                ids[q], scores[q] = np.take_along_axis(i, best, 1), np.take_along_axis(s, best, 1)
                full = ids[q, -1] != _NONE
                kth[q[full]], kth_id[q[full]] = scores[q[full], -1], ids[q[full], -1]
        return ids, scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows as float64 where every inner product stays exact, else int64."""
    m = np.stack(vectors.to_numpy()).astype(np.int64)
    peak = float(np.abs(m).max(initial=0))
    return m.astype(np.float64) if peak * peak * m.shape[1] < 2.0 ** 52 else m


def _search(k: int):
    def search(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, v = _matrix(queries["v"]), _matrix(items["v"])
        if q.dtype != v.dtype or float(np.abs(q).max()) * float(np.abs(v).max()) * q.shape[1] >= 2.0 ** 52:
            q, v = q.astype(np.int64), v.astype(np.int64)
        qids = queries["query_id"].to_numpy()
        ids, scores = Tree(items["vec_id"].to_numpy(), v).search(
            qids, q, k, queries["kth"].to_numpy(), queries["kth_id"].to_numpy())
        found = ids != _NONE
        return pd.DataFrame({"query_id": np.repeat(qids, found.sum(axis=1)),
                             "vec_id": ids[found], "score": scores[found]})
    return search


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
          shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row where ``is_query``
    holds, the ``k`` other rows with the largest integer inner product of the
    scaled vectors (see :func:`scaled`), ties to the smaller vec_id.

    Needs vec_id and embedding; other columns are ignored. Vectors that are
    null or hold null or non-finite components take no part; only vectors of
    the same length are compared. A query with fewer than ``k`` others gets
    them all. vec_id must be unique: rows that repeat one are taken once.
    """
    rows = (vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
            .select("vec_id", scaled("embedding", scale).alias("v"), is_query.alias("asks"))
            .withColumn("dim", F.size("v")).where("dim > 0").dropDuplicates(["vec_id"]))
    rows = staged(rows, "vectors")
    count, asking = rows.agg(F.count("vec_id"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(count / shard_rows)), max(1, math.ceil(asking / query_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    # Aliases, because both sides come from one table.
    items = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "v", "dim")], shard.alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "v", "dim",
                                        shard.alias("home"), block.alias("block"))
    schema, group = "query_id long, vec_id long, score long", ("dim", "block", "shard")

    def searched(q: DataFrame) -> DataFrame:
        return (q.select("query_id", "v", "kth", "kth_id", *group).groupBy(*group)
                .cogroup(items.groupBy(*group)).applyInPandas(_search(k), schema))

    first = staged(searched(queries.withColumn("shard", F.col("home"))
                            .withColumn("kth", F.lit(_LOW)).withColumn("kth_id", F.lit(_NONE))), "home_hits")
    if shards == 1:
        return _ranked(first, k).select("query_id", "rank", "vec_id", "score")
    known = _ranked(first, k).where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("kth"), F.col("vec_id").alias("kth_id"))
    others = (queries.join(known, "query_id", "left")
              .withColumn("kth", F.coalesce("kth", F.lit(_LOW)))
              .withColumn("kth_id", F.coalesce("kth_id", F.lit(_NONE)))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where("shard != home"))
    return _ranked(first.unionByName(searched(others)), k).select("query_id", "rank", "vec_id", "score")
