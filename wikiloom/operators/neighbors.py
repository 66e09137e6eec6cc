"""Exact nearest neighbours within one large table of vectors.

Vectors are dealt to lists by their nearest centroid, and each list is split
into blocks of bounded size. A vector is first compared with its own block. The
angle to its kth neighbour there, its angle to each centroid and the widest angle
within each list tell which lists can't hold a closer vector: the angle to any of
their members is at least the difference of the two. Only the other lists are
searched, so where vectors form topics most pairs are never scored. The centroids
decide how much is left out, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiloom.operators.approx import train_lists
from wikiloom.operators.retrieve import matrix, rank_top_k, related_chunks, scorer
from wikiloom.session import staged

# Most lists, and the fewest vectors for each. Each list costs every vector an angle.
LISTS = 128
LIST_ROWS = 1024
# Most vectors that one task compares at a time.
BLOCK_ROWS = 16384
# Vectors that the centroids are fitted on.
SAMPLE_ROWS = 25_000
# Angles are compared with this much room for rounding.
_ROOM = 1e-5


def _angles(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    with np.errstate(all="ignore"):
        rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    # A vector without a direction has no neighbours; any list will do.
    return np.arccos(np.clip(np.nan_to_num(rows @ centroids.T), -1, 1))


def _listed(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vectors`` with the nearest list of each and the angle to its centroid."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angles = _angles(matrix(pa.chunked_array([batch["embedding"]])), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch["chunk_id"], batch["embedding"], pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))],
                    names=["chunk_id", "embedding", "list_id", "angle"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("chunk_id", "embedding").mapInArrow(deal, f"chunk_id string, embedding {kind}, list_id int, angle double")


def _visits(queries: DataFrame, centroids: np.ndarray, widest: np.ndarray) -> DataFrame:
    """``queries`` with the lists that can hold a vector as close as ``least``, the
    cosine of the kth neighbour known so far."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                reach = np.arccos(np.clip(batch["least"].to_numpy(), -1, 1))[:, None] + _ROOM
                open_ = _angles(matrix(pa.chunked_array([batch["embedding"]])), centroids) - widest <= reach
                ends = np.r_[0, open_.sum(axis=1).cumsum()].astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.nonzero(open_)[1].astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "lists"])

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.select("chunk_id", "embedding", "home", "least").mapInArrow(
        choose, f"chunk_id string, embedding {kind}, home string, least double, lists array<int>")


def nearest_chunks(chunks: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS, query_rows: int = 4 * BLOCK_ROWS,
                   list_rows: int = LIST_ROWS) -> DataFrame:
    """(chunk_id, rank, neighbor_id, score): for every chunk (chunk_id,
    embedding), its ``k`` most similar other chunks. chunk_id must be unique."""
    chunks = staged(chunks.select("chunk_id", "embedding"), "chunk-vectors")
    n = chunks.count()
    if n <= block_rows:
        return related_chunks(chunks, k, query_blocks=1, item_blocks=1)
    # One row per list.
    fitted = train_lists(chunks, max(1, min(LISTS, n // list_rows)), n, SAMPLE_ROWS).orderBy("list_id").collect()
    centroids = np.array([r.embedding for r in fitted])
    listed = staged(_listed(chunks, centroids), "listed-vectors")
    sizes = listed.groupBy("list_id").agg(F.count("chunk_id").alias("n"), F.max("angle").alias("widest")).collect()
    widest = np.full(len(centroids), -np.inf)
    widest[[r.list_id for r in sizes]] = [r.widest for r in sizes]

    def split(counts: list, rows: int, key: str):
        # How many blocks a list is split into, and the block of a row.
        number = F.element_at(F.create_map(*[F.lit(x) for r in counts for x in (r.list_id, -(-r.n // rows))]), F.col("list_id"))
        return number, F.pmod(F.xxhash64(key), number).cast("int")

    n_blocks, block = split(sizes, block_rows, "chunk_id")
    placed = listed.select("chunk_id", "embedding", "list_id", block.alias("block"))
    home = F.concat_ws("-", "list_id", "block")
    schema, score = "chunk_id string, neighbor_id string, score double", scorer(k, "chunk_id", "neighbor_id", exclude_self=True)

    def within(rows: pa.Table) -> pa.Table:
        return score(rows, rows.rename_columns(["neighbor_id", *rows.column_names[1:]]))

    first = staged(placed.groupBy("list_id", "block").applyInArrow(within, schema), "near-pairs")
    known = first.groupBy("chunk_id").agg(F.count("score").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
    asking = (placed.select("chunk_id", "embedding", home.alias("home")).join(known.drop("n"), "chunk_id", "left")
              .na.fill(-1.0, ["least"]))
    visits = (staged(_visits(asking, centroids, widest), "visits").withColumn("list_id", F.explode("lists"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks.cast("int") - 1)))
              .where(home != F.col("home")).drop("home", "lists"))
    asked = visits.groupBy("list_id").agg(F.max("block").alias("_last"), F.count("chunk_id").alias("rows")).selectExpr(
        "list_id", "div(rows, _last + 1) AS n").collect()
    if not asked:
        return rank_top_k(first, k, "chunk_id", "neighbor_id")
    n_parts, part = split(asked, query_rows, "chunk_id")
    group = ["list_id", "block", "part"]
    items = (placed.withColumnRenamed("chunk_id", "neighbor_id").where(n_parts.isNotNull())
             .withColumn("part", F.explode(F.sequence(F.lit(0), n_parts.cast("int") - 1))))
    others = (visits.withColumn("part", part).groupBy(*group).cogroup(items.groupBy(*group))
              .applyInArrow(scorer(k, "chunk_id", "neighbor_id"), schema))
    return rank_top_k(first.unionByName(others), k, "chunk_id", "neighbor_id")
