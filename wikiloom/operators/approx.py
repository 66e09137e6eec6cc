"""Approximate top-k retrieval with an inverted-file (IVF) index.

Vectors are normalised and clustered by k-means into ``lists`` coarse lists.
Each question probes its ``probes`` nearest list centroids and is scored exactly
only against the vectors in those lists, with the same blocked scorer as exact
retrieval, keyed by list. Work per question falls from all vectors to about
probes/lists of them; a list that holds a third of all vectors is split over
vector blocks like any other group. Returned scores are exact cosine scores of
their pairs.

The lists are fitted on a bounded sample of the vectors; every vector is then
assigned to one. An index can be stored: each update adds a version that holds
the new vectors, in a folder per list, and the ids of those that they replace.
Searches read only the folders of the lists that are probed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom.functions.vectors import DIM, usable
from wikiloom.operators.retrieve import (ITEM_BLOCK_ROWS, QUERY_BLOCK_ROWS, rank_top_k,
                                         score_blocks)
from wikiloom.operators.vectors import latest_chunk_vectors
from wikiloom.session import staged
from wikiloom.sources import snapshots

SEED = 7
# Most vectors that the lists are fitted on, and the fewest for each list.
SAMPLE_ROWS = 100_000
LIST_ROWS = 10
ITERATIONS = 10
# The list of chunks whose latest vector can't be scored.
NO_LIST = -1


def default_lists(n_vectors: int) -> int:
    """About the square root of the vector count, the usual IVF choice, as far
    as the sample can tell that many lists apart."""
    return max(1, min(int(math.sqrt(n_vectors)), SAMPLE_ROWS // LIST_ROWS))


def default_probes(lists: int) -> int:
    """A quarter of the lists: high recall at a fourfold cut in scoring work."""
    return max(1, math.ceil(lists / 4))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-30)[:, None]


def fit_lists(vectors: np.ndarray, lists: int, iterations: int = ITERATIONS) -> np.ndarray:
    """Unit-length centroids of spherical k-means: both the assignment of
    vectors and the choice of lists to probe rank centroids by cosine."""
    units = np.unique(_unit(vectors.astype(np.float64)), axis=0)
    centroids = units[np.random.default_rng(SEED).permutation(len(units))[:lists]]
    for _ in range(iterations):
        nearest = np.concatenate([(units[a:a + 4096] @ centroids.T).argmax(axis=1) for a in range(0, len(units), 4096)])
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centroids[used] = _unit(np.add.reduceat(units[order], first))
    return centroids


def train_lists(vectors: DataFrame, lists: int, n_vectors: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(list_id, embedding): centroids fitted in one task on at most about
    ``sample_rows`` of the ``n_vectors`` vectors, chosen by a hash of chunk_id."""
    share = int(1e6 * min(1.0, sample_rows / max(1, n_vectors)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = fit_lists(np.stack(rows.sort_values("chunk_id")["embedding"]), lists)
        return pd.DataFrame({"list_id": range(len(found)), "embedding": list(found)})

    return staged(vectors.where(F.pmod(F.xxhash64("chunk_id"), F.lit(1_000_000)) < share).select("chunk_id", "embedding")
                  .groupBy().applyInPandas(fit, "list_id int, embedding array<double>"), "centroids")


def nearest_lists(vectors: DataFrame, key: str, centroids: DataFrame, n: int) -> DataFrame:
    """(key, list_id) for the ``n`` centroids most similar to each vector.
    The centroid table has one row per list, so it forms a single block."""
    return (rank_top_k(score_blocks(vectors, centroids, n, qkey=key, ikey="list_id",
                                    item_blocks=1), n, key, "list_id")
            .select(key, "list_id"))


def _search(questions: DataFrame, items: DataFrame, centroids: DataFrame, k: int, probes: int) -> DataFrame:
    """Top-k of ``items`` (chunk_id, embedding, list_id) per question. A
    question whose lists hold too few vectors is scored against all."""
    asked = staged(questions.join(nearest_lists(questions, "question_id", centroids, probes), "question_id"),
                   "probing_questions")
    # At most one number per list, so that other lists are not read.
    wanted = [r.list_id for r in asked.select("list_id").distinct().collect()]
    near = items.where(F.col("list_id").isin(wanted))

    def blocks(side: DataFrame, rows: int) -> int:
        # Blocks divide each list, so its largest one sets their number.
        largest = side.groupBy("list_id").count().agg(F.max("count")).first()[0] or 1
        return math.ceil(largest / rows)

    probed = staged(rank_top_k(score_blocks(
        asked, near, k, qkey="question_id", ikey="chunk_id", scope="list_id",
        query_blocks=blocks(asked, QUERY_BLOCK_ROWS), item_blocks=blocks(near, ITEM_BLOCK_ROWS)),
        k, "question_id", "chunk_id"), "probed")
    full = probed.groupBy("question_id").count().where(F.col("count") >= k)
    short = staged(questions.join(full, "question_id", "left_anti"), "short_questions")
    if short.isEmpty():
        return probed
    rest = rank_top_k(score_blocks(short, items.select("chunk_id", "embedding"), k, qkey="question_id", ikey="chunk_id"),
                      k, "question_id", "chunk_id")
    return probed.join(short.select("question_id"), "question_id", "left_anti").unionByName(rest)


def approx_top_k(questions: DataFrame, vectors: DataFrame, k: int = 5,
                 lists: int | None = None, probes: int | None = None) -> DataFrame:
    """Approximate top-k per question by cosine over an IVF index.

    ``questions`` holds (question_id, embedding) and ``vectors`` holds
    (chunk_id, embedding), both usable. Every returned chunk is a candidate
    and every score exact. A question whose probed lists hold fewer than ``k``
    vectors is scored against all, so each gets min(k, candidates) rows.
    """
    # Both inputs are read several times: sizing, training, assignment, scoring.
    vectors, questions = staged(vectors, "vectors"), staged(questions, "question_vectors")
    n = vectors.count()
    if n == 0:
        return rank_top_k(score_blocks(questions, vectors, k, qkey="question_id",
                                       ikey="chunk_id"), k, "question_id", "chunk_id")
    lists = lists or default_lists(n)
    centroids = train_lists(vectors, lists, n)
    items = staged(vectors.join(nearest_lists(vectors, "chunk_id", centroids, 1), "chunk_id"), "listed_vectors")
    return _search(questions, items, centroids, k, min(lists, probes or default_probes(lists)))


INDEXED = "chunk_id string, vector_id bigint, embedded_at timestamp, embedding array<float>, list_id int"
CENTROIDS = "list_id int, embedding array<double>"


def _paths(spark: SparkSession, root: str, part: str) -> list[str]:
    return [f"{root.rstrip('/')}/{v}/{part}" for v in snapshots.committed_versions(spark, root)]


def indexed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The rows (INDEXED) that a stored index holds: the latest of each chunk.
    Those that can't be scored stand in NO_LIST, without their vector."""
    rows = [spark.read.schema(INDEXED).parquet(p) for p in _paths(spark, root, "vectors")]
    if not rows:
        return spark.createDataFrame([], INDEXED)
    held = rows[0]
    for more in rows[1:]:
        held = held.unionByName(more)
    replaced = spark.read.schema("vector_id bigint").parquet(*_paths(spark, root, "replaced"))
    return held.join(replaced, "vector_id", "left_anti").select(*held.columns)


def update_index(rows: DataFrame, root: str, dim: int = DIM) -> None:
    """Adds landed vectors (vector_id, chunk_id, model, dims, embedding,
    embedded_at) to the index stored under ``root``; the first call builds it.

    Of each chunk the index holds the latest vector, by embedded_at, then
    vector_id, whatever order they are added in; rows added again change nothing.
    A chunk whose latest vector can't be scored is not found. The lists stay as
    the first call fitted them. One writer at a time is assumed.
    """
    spark = rows.sparkSession
    stored = indexed_vectors(spark, root).select("chunk_id", F.col("vector_id").alias("_id"), F.col("embedded_at").alias("_at"))
    sound = F.coalesce(usable("embedding", dim), F.lit(False))
    new = staged(latest_chunk_vectors(rows).join(stored, "chunk_id", "left")
                 .where(F.col("_id").isNull() | (F.struct("embedded_at", "vector_id") > F.struct("_at", "_id")))
                 .select("chunk_id", "vector_id", "embedded_at", F.when(sound, F.col("embedding")).alias("embedding"), "_id"),
                 "new_vectors")
    if new.isEmpty():
        return
    scored = new.where(F.col("embedding").isNotNull())
    centroids = snapshots.read_latest(spark, f"{root}/centroids")
    if centroids is None:
        n = scored.count()
        if n:
            centroids = snapshots.replace(train_lists(scored, default_lists(n), n), f"{root}/centroids")
    if centroids is None:
        listed = new.withColumn("list_id", F.lit(NO_LIST))
    else:
        listed = (new.join(nearest_lists(scored.select("chunk_id", "embedding"), "chunk_id", centroids, 1), "chunk_id", "left")
                  .na.fill(NO_LIST, ["list_id"]))
    version = snapshots.new_version(root)
    listed.drop("_id").repartition("list_id", F.pmod("vector_id", F.lit(8))).write.partitionBy("list_id").parquet(f"{version}/vectors")
    new.where(F.col("_id").isNotNull()).select(F.col("_id").alias("vector_id")).write.parquet(f"{version}/replaced")
    snapshots.commit(spark, version)


def search_index(questions: DataFrame, root: str, k: int = 5, probes: int | None = None) -> DataFrame:
    """Approximate top-k per question (question_id, embedding) from a stored
    index. Each question gets ``k`` rows, or as many as vectors are held."""
    spark = questions.sparkSession
    items = indexed_vectors(spark, root).where(F.col("list_id") != NO_LIST).select("chunk_id", "embedding", "list_id")
    centroids = snapshots.read_latest(spark, f"{root}/centroids")
    if centroids is None:
        centroids = spark.createDataFrame([], CENTROIDS)
    return _search(questions, items, centroids, k, probes or default_probes(centroids.count()))
