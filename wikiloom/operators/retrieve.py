"""Exact cosine retrieval over whole tables of queries and vectors.

Scoring every query against every vector is the work itself, so the plan is
a blocked nested loop that Spark schedules: queries are hashed into query
blocks and vectors into vector blocks of bounded size; each query row is
copied to every vector block and each vector row to every query block, so
that every (query block, vector block) pair meets in one group of an equi-key
cogroup. A group is scored in numpy and pruned to the best k per query
before anything is shuffled again; the final per-query top-k is a window
with a group limit over at most (vector blocks x k) rows per query. No pair
is ever materialised as a row, nothing is collected to the driver, and a
hot scope (a space holding a third of all chunks) is split over many vector
blocks like any other.

Scores are dot(q, v) / (|q| |v|) in double precision from the stored floats.
Ties order by the smaller item key, so the result is a total order and does
not depend on how the inputs are split.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK_ROWS = 65536
ITEM_BLOCK_ROWS = 65536
_SUB_BLOCK = 32
_GROUPED = 32


def _type_of(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def _blocks(rows: int, per_block: int) -> int:
    return max(1, math.ceil(rows / per_block))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The rows of an Arrow column of equally long vectors, as stored."""
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if lengths["min"] != lengths["max"]:
        raise ValueError(f"vectors of {lengths['min']} to {lengths['max']} components can't be compared")
    flat = pc.list_flatten(vectors).combine_chunks()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _units(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the rows that have a direction, these rows at unit length
    in single precision, and the lengths of all rows."""
    norms, units = np.empty(len(rows)), np.empty(rows.shape, dtype=np.float32)
    for a in range(0, len(rows), 4096):
        part = rows[a:a + 4096].astype(np.float64)
        norms[a:a + 4096] = np.sqrt(np.einsum("ij,ij->i", part, part))
        with np.errstate(all="ignore"):
            units[a:a + 4096] = part / norms[a:a + 4096, None]
    sound = np.flatnonzero((norms > 0) & np.isfinite(norms))
    return sound, _rows(units, sound), norms


def _rows(rows: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The rows at the places ``kept``, in order; not copied if it is all of them."""
    return rows if len(kept) == len(rows) else rows[kept]


def _repeated(rows: np.ndarray) -> np.ndarray:
    """Whether another row may be equal, by a number formed from each row's bits.
    Equal rows always share it; few others do."""
    bits = np.ascontiguousarray(rows).view(f"u{rows.dtype.itemsize}")
    marks = np.zeros(len(rows), dtype=np.uint64)
    for column in bits.T:
        marks = (marks ^ column) * np.uint64(0x9E3779B97F4A7C15)
        marks ^= marks >> np.uint64(32)
    _, group, size = np.unique(marks, return_inverse=True, return_counts=True)
    return size[group] > 1


def _needed(rows: np.ndarray, by_key: np.ndarray, copies: int) -> np.ndarray:
    """Of equal rows the first ``copies`` by key: the others can't be among the best."""
    repeated = _repeated(rows)
    if not repeated.any():
        return np.arange(len(rows))
    by_key = by_key[repeated[by_key]]
    row = np.ascontiguousarray(rows[by_key]).view(f"V{rows.dtype.itemsize * rows.shape[1]}").ravel()
    group = np.unique(row, return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(group))[:-1]]
    needed = ~repeated
    needed[by_key[order[np.arange(len(order)) - starts[group[order]] < copies]]] = True
    return np.flatnonzero(needed)


def _best_pairs(qv, iv, qcode, icode, key_rank, k, decimals, least):
    """(query, item, score) places of every query's best ``k`` items."""
    q_at, q_unit, qn = _units(qv)
    i_at, i_unit, inn = _units(iv)
    if not len(q_at) or not len(i_at):
        return
    # How far a rough score can be off, and how far apart two scores that tie can be.
    slack = (qv.shape[1] + 8) * 2.5e-7 + (0 if decimals is None else 10.0 ** -decimals)
    own = np.argsort(icode[i_at], kind="stable")
    own_codes = icode[i_at][own]
    groups = len(i_at) // _GROUPED
    for a in range(0, len(q_at), _SUB_BLOCK):
        at = q_at[a:a + _SUB_BLOCK]
        # A matrix product is fast, but how it rounds depends on a pair's
        # place in the block. It only picks the pairs that can matter.
        rough = q_unit[a:a + _SUB_BLOCK] @ i_unit.T
        if qcode is not None:
            ends = zip(np.searchsorted(own_codes, qcode[at]), np.searchsorted(own_codes, qcode[at], "right"))
            for r, (x, y) in enumerate(ends):
                rough[r, own[x:y]] = -np.inf
        bar = np.full(len(at), np.finfo(np.float32).min)
        if k is not None and len(i_at) > k:
            tops = rough
            if groups >= 4 * k:
                # The best of each group: k groups that reach a score hold k pairs that do.
                tops = rough[:, :groups].copy()
                for x in range(groups, groups * _GROUPED, groups):
                    np.maximum(tops, rough[:, x:x + groups], out=tops)
            bar = np.maximum(bar, np.partition(tops, tops.shape[1] - k, axis=1)[:, -k] - slack)
        if least is not None:
            bar = np.maximum(bar, least[at] - slack)
        near = np.flatnonzero(rough >= bar.astype(np.float32)[:, None])
        r, i = near // len(i_at), i_at[near % len(i_at)]
        score = np.empty(len(near))
        for x in range(0, len(near), 16384):
            # These are summed in a fixed order, so equal pairs tie.
            q_part, i_part = at[r[x:x + 16384]], i[x:x + 16384]
            score[x:x + 16384] = np.einsum("id,id->i", iv[i_part].astype(np.float64), qv[q_part].astype(np.float64)) / (
                qn[q_part] * inn[i_part])
        if decimals is not None:
            score = score.round(decimals)
        if k is not None:
            order = np.lexsort((key_rank[i], -score, r))
            r, i, score = r[order], i[order], score[order]
            best = np.arange(len(r)) - np.searchsorted(r, r) < k
            r, i, score = r[best], i[best], score[best]
        yield at[r], i, score


def scorer(k: int | None, qkey: str, ikey: str, exclude_self: bool = False, decimals: int | None = None):
    """Scores a block of queries (qkey, embedding) against a block of items
    (ikey, embedding): every query's best ``k``, as (qkey, ikey, score). Queries
    can bring the score that a pair must reach to count, as ``least``."""

    def score(q: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if q.num_rows and items.num_rows:
            qkeys, ikeys = q[qkey].combine_chunks(), items[ikey].combine_chunks()
            codes = pc.fill_null(pa.chunked_array([ikeys, qkeys.cast(ikeys.type)]).combine_chunks().dictionary_encode().indices, -1) \
                .to_numpy(zero_copy_only=False) if exclude_self else np.zeros(len(ikeys), dtype=np.int64)
            icode, qcode = codes[:len(ikeys)], codes[len(ikeys):] if exclude_self else None
            iv, by_key = matrix(items["embedding"]), pc.array_sort_indices(ikeys).to_numpy()
            key_rank = np.empty(len(ikeys), dtype=np.int64)
            key_rank[by_key] = np.arange(len(ikeys))
            kept = np.arange(len(ikeys))
            if k is not None:
                kept = _needed(iv, by_key, k + (np.unique(icode, return_counts=True)[1].max() if exclude_self else 0))
            least = q["least"].to_numpy() if "least" in q.column_names else None
            found = [(qkeys.take(pa.array(a)), ikeys.take(pa.array(kept[b])), pa.array(s)) for a, b, s in _best_pairs(
                matrix(q["embedding"]), _rows(iv, kept), qcode, icode[kept], key_rank[kept], k, decimals, least)]
        kinds = (q[qkey].type, items[ikey].type, pa.float64())
        columns = zip(*found) if found else [()] * 3
        return pa.table([pa.chunked_array(list(c), type=t) for c, t in zip(columns, kinds)], names=[qkey, ikey, "score"])
    return score


def score_blocks(queries: DataFrame, items: DataFrame, k: int | None, *,
                 qkey: str, ikey: str, scope: str | None = None,
                 exclude_self: bool = False, decimals: int | None = None,
                 query_blocks: int | None = None, item_blocks: int | None = None) -> DataFrame:
    """Candidate (qkey, ikey, score) rows: for every query, its best ``k``
    items of each vector block (every item when ``k`` is None).

    ``queries`` holds (qkey, embedding[, scope]) and ``items`` holds
    (ikey, embedding[, scope]); with ``scope``, a query meets only items of
    the same scope. With ``decimals``, scores are rounded before they are
    compared. Block counts default to row counts over block sizes.
    """
    if query_blocks is None:
        query_blocks = _blocks(queries.count(), QUERY_BLOCK_ROWS)
    if item_blocks is None:
        item_blocks = _blocks(items.count(), ITEM_BLOCK_ROWS)
    scope_cols = [scope] if scope else []

    def fresh(*names):
        # New attribute ids, so that two sides derived from one table can meet.
        return [F.col(n).alias(n) for n in names]

    q = queries.select(
        *fresh(qkey, "embedding", *scope_cols),
        F.pmod(F.xxhash64(qkey), F.lit(query_blocks)).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("_ib"))
    it = items.select(
        *fresh(ikey, "embedding", *scope_cols),
        F.pmod(F.xxhash64(ikey), F.lit(item_blocks)).cast("int").alias("_ib"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("_qb"))
    # Both sides must agree on key types: cogroup hashes an int and a bigint
    # of equal value to different partitions.
    group = [*scope_cols, "_qb", "_ib"]
    schema = (f"{qkey} {_type_of(queries, qkey)}, {ikey} {_type_of(items, ikey)}, "
              "score double")
    score = scorer(k, qkey, ikey, exclude_self, decimals)

    def pairs(q: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        return score(*(pa.Table.from_pandas(x, preserve_index=False) for x in (q, items))).to_pandas()

    return q.groupBy(*group).cogroup(it.groupBy(*group)).applyInPandas(pairs, schema)


def rank_top_k(candidates: DataFrame, k: int, qkey: str, ikey: str) -> DataFrame:
    """Final per-query top-k by score, ties by the smaller item key."""
    w = Window.partitionBy(qkey).orderBy(F.col("score").desc(), F.col(ikey).asc())
    return (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(qkey, F.col("rank").cast("int"), ikey, "score"))


def top_k(queries: DataFrame, items: DataFrame, k: int = 5, *, qkey: str, ikey: str,
          scope: str | None = None, exclude_self: bool = False, **blocks) -> DataFrame:
    """Exact top-k items per query by cosine similarity."""
    cands = score_blocks(queries, items, k, qkey=qkey, ikey=ikey, scope=scope,
                         exclude_self=exclude_self, **blocks)
    return rank_top_k(cands, k, qkey, ikey)


def top_k_per_question(questions: DataFrame, chunks: DataFrame, k: int = 5, **blocks) -> DataFrame:
    """Exact top-k chunks for each question with a usable vector."""
    return top_k(questions, chunks, k, qkey="question_id", ikey="chunk_id", **blocks).select(
        "question_id", "rank", "chunk_id", "score")


def space_scoped_top_k(questions: DataFrame, chunks: DataFrame, chunk_spaces: DataFrame,
                       k: int = 5, query_blocks: int | None = None,
                       item_blocks: int | None = None) -> DataFrame:
    """Top-k per question; a question that names a space sees only chunks
    of pages in that space, the others see every chunk.

    ``questions`` holds (question_id, embedding, space_key) and
    ``chunk_spaces`` (chunk_id, space_key). Block counts come from the two
    vector tables, not from the space join, so sizing them never computes
    the chunk table. A space holding a third of all chunks is spread over
    the vector blocks like the rest.
    """
    if query_blocks is None:
        query_blocks = _blocks(questions.count(), QUERY_BLOCK_ROWS)
    if item_blocks is None:
        item_blocks = _blocks(chunks.count(), ITEM_BLOCK_ROWS)
    blocks = {"query_blocks": query_blocks, "item_blocks": item_blocks}
    scoped_q = questions.where(F.col("space_key").isNotNull())
    open_q = questions.where(F.col("space_key").isNull()).select("question_id", "embedding")
    scoped_items = chunks.join(chunk_spaces.where(F.col("space_key").isNotNull()), "chunk_id")
    scoped = score_blocks(scoped_q, scoped_items, k, qkey="question_id", ikey="chunk_id",
                          scope="space_key", **blocks)
    unscoped = score_blocks(open_q, chunks, k, qkey="question_id", ikey="chunk_id", **blocks)
    return rank_top_k(scoped.unionByName(unscoped), k, "question_id", "chunk_id")


def related_chunks(chunks: DataFrame, k: int = 5, **blocks) -> DataFrame:
    """For every chunk, its k most similar other chunks."""
    items = chunks.select(F.col("chunk_id").alias("neighbor_id"), "embedding")
    cands = score_blocks(chunks.select("chunk_id", "embedding"), items, k,
                         qkey="chunk_id", ikey="neighbor_id", exclude_self=True, **blocks)
    return rank_top_k(cands, k, "chunk_id", "neighbor_id").select(
        "chunk_id", "rank", "neighbor_id", "score")


def lookup_chunks(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Hits with the title and text of their chunk; hits naming no chunk are
    dropped and ranks are kept as retrieved. Text joins only the k rows per
    question that survived ranking."""
    return (hits.join(chunks.select("chunk_id", "title", "chunk_text"), "chunk_id")
            .select("question_id", "rank", "chunk_id", "score", "title", "chunk_text"))


def build_context(questions: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Per question, its hits as 'Title: ..\\nContent: ..' blocks joined by a
    blank line in rank order ('' without hits), and the number of hits."""
    block = F.concat(F.lit("Title: "), F.coalesce("title", F.lit("")),
                     F.lit("\nContent: "), F.coalesce("chunk_text", F.lit("")))
    per_q = (looked_up.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", block.alias("block")))).alias("_b"))
        .select("question_id",
                F.array_join(F.transform("_b", lambda s: s.getField("block")), "\n\n").alias("context"),
                F.size("_b").alias("n_hits")))
    return (questions.select("question_id").join(per_q, "question_id", "left")
            .select("question_id", F.coalesce("context", F.lit("")).alias("context"),
                    F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits")))
