"""Retrieval against brute-force numpy scoring, block-layout independence,
and the hand-worked ranking example."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wikiloom.operators import neighbors as N
from wikiloom.operators import retrieve as R
from wikiloom.operators import vectors as V
from wikiloom.plans import retrieval as RP
from wikiloom.sources.tables import read_table


def _exact(questions, chunks, k):
    """Brute force: every pair scored, sorted by (-score, chunk_id)."""
    out = {}
    for qid, q in questions:
        q = np.asarray(q, dtype=float)
        scored = []
        for cid, v in chunks:
            v = np.asarray(v, dtype=float)
            scored.append((-(q @ v) / (np.linalg.norm(q) * np.linalg.norm(v)), cid))
        scored.sort()
        out[qid] = [(c, -s) for s, c in scored[:k]]
    return out


@pytest.fixture(scope="module")
def usable(spark):
    folder = data_dir("sf0.01")
    q = V.usable_question_vectors(read_table(spark, folder, "question_vectors"))
    c = V.usable_chunk_vectors(read_table(spark, folder, "chunk_vectors"))
    return q, c


def test_top_k_matches_brute_force(usable):
    q, c = usable
    got = {}
    for r in R.top_k_per_question(q, c, 5).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.chunk_id, r.score))
    want = _exact([(r.question_id, r.embedding) for r in q.collect()],
                  [(r.chunk_id, r.embedding) for r in c.collect()], 5)
    assert got.keys() == want.keys()
    for qid, rows in got.items():
        rows.sort()
        assert [cid for _, cid, _ in rows] == [cid for cid, _ in want[qid]]
        assert np.allclose([s for _, _, s in rows], [s for _, s in want[qid]], atol=1e-12)


@pytest.mark.parametrize("blocks", [(3, 1), (1, 4), (5, 3)])
def test_result_does_not_depend_on_blocks(usable, blocks):
    q, c = usable
    base = {(r.question_id, r.rank): (r.chunk_id, r.score)
            for r in R.top_k_per_question(q, c, 5, query_blocks=1, item_blocks=1).collect()}
    got = {(r.question_id, r.rank): (r.chunk_id, r.score)
           for r in R.top_k_per_question(q, c, 5, query_blocks=blocks[0],
                                         item_blocks=blocks[1]).collect()}
    assert got == base


def test_result_does_not_depend_on_order(spark, usable):
    q, c = usable
    base = R.top_k_per_question(q, c, 5).collect()
    shuffled = R.top_k_per_question(q.repartition(7).orderBy(F.rand(3)),
                                    c.repartition(5).orderBy(F.rand(4)), 5).collect()
    assert sorted(base) == sorted(shuffled)


def test_ranking_example(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    c = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [1.0, 1.0]), ("d", [0.0, 1.0]),
         ("e", [-1.0, -1.0]), ("f", [-1.0, 0.0]), ("z", [0.0, 0.0])],
        "chunk_id string, embedding array<float>").where(V.usable("embedding", 2))
    rows = [(r.rank, r.chunk_id, round(r.score, 6)) for r in
            R.top_k_per_question(q, c, 5).orderBy("rank").collect()]
    assert rows == [(1, "a", 1.0), (2, "b", 1.0), (3, "c", 0.707107), (4, "d", 0.0),
                    (5, "e", -0.707107)]


def test_scaling_leaves_scores_unchanged(spark, usable):
    q, c = usable
    scaled = c.withColumn("embedding", F.transform("embedding", lambda x: x * F.lit(3.5)))
    a = {(r.question_id, r.rank): (r.chunk_id, round(r.score, 9))
         for r in R.top_k_per_question(q, c, 5).collect()}
    b = {(r.question_id, r.rank): (r.chunk_id, round(r.score, 9))
         for r in R.top_k_per_question(q, scaled, 5).collect()}
    assert a == b


def test_related_chunks_excludes_self(usable):
    _, c = usable
    rows = R.related_chunks(c, 5).collect()
    assert all(r.chunk_id != r.neighbor_id for r in rows)
    per = {}
    for r in rows:
        per.setdefault(r.chunk_id, []).append(r.rank)
    assert all(sorted(v) == [1, 2, 3, 4, 5] for v in per.values())


def test_approximate_recall(spark):
    folder = data_dir("sf0.1")
    exact, approx = {}, {}
    for r in RP.top_k_per_question(spark, folder).collect():
        exact.setdefault(r.question_id, set()).add(r.chunk_id)
    rows = RP.approx_top_k_per_question(spark, folder).collect()
    for r in rows:
        approx.setdefault(r.question_id, set()).add(r.chunk_id)
    recall = np.mean([len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact])
    assert recall >= 0.9


def test_nearest_documents(spark):
    rows = RP.nearest_documents(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [r.doc_id for r in rows] == [0, 365, 334, 387, 423]
    assert [round(r.score, 6) for r in rows] == [1.0, 0.369994, 0.362722, 0.331139, 0.296934]


def test_space_scope_limits_candidates(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0], "A"), (2, [1.0, 0.0], None)],
                              "question_id bigint, embedding array<float>, space_key string")
    c = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.1]), ("x", [0.0, 1.0])],
                              "chunk_id string, embedding array<float>")
    spaces = spark.createDataFrame([("a", "B"), ("b", "B"), ("x", "A")], "chunk_id string, space_key string")
    rows = {(r.question_id, r.rank): r.chunk_id
            for r in R.space_scoped_top_k(q, c, spaces, 5).collect()}
    assert rows == {(1, 1): "x", (2, 1): "a", (2, 2): "b", (2, 3): "x"}


def test_neighbors_across_lists_are_exact(spark):
    rng = np.random.default_rng(5)
    # Made-up vectors: some topics, copies, and strays between the topics.
    rows = np.concatenate([rng.normal(size=(12, 8)).repeat(40, axis=0) + 0.4 * rng.normal(size=(480, 8)),
                           np.ones((30, 8)), rng.normal(size=(60, 8))]).astype(np.float32)
    chunks = spark.createDataFrame([(f"c{i}", r.tolist()) for i, r in enumerate(rows)], "chunk_id string, embedding array<float>")

    def found(df):
        return sorted((r.chunk_id, r.rank, r.neighbor_id, r.score) for r in df.collect())

    want = found(R.related_chunks(chunks, 5))
    got = found(N.nearest_chunks(chunks, 5, block_rows=50, query_rows=40, list_rows=20))
    assert got == want and len(want) == 5 * len(rows)


def test_scoring_a_block_takes_little_memory_beyond_it():
    vectors = np.random.default_rng(5).normal(size=(40_000, 64)).astype(np.float32)

    def table(key, rows):
        return pa.table({key: np.arange(len(rows)), "embedding": pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * 64, rows.ravel())})

    questions, chunks = table("question_id", vectors[:100]), table("chunk_id", vectors)
    tracemalloc.start()
    try:
        best = R.scorer(1, "question_id", "chunk_id")(questions, chunks)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert best["chunk_id"].to_pylist() == list(range(100))
    assert peak < 2.5 * vectors.nbytes


def test_equal_vectors_are_kept_as_often_as_they_can_count():
    rng = np.random.default_rng(6)
    rows, by_key = rng.normal(size=(300, 4)).astype(np.float32)[rng.integers(0, 300, 900)], rng.permutation(900).astype(np.uint64)
    seen, wanted = Counter(), []
    for at in by_key.tolist():
        seen[rows[at].tobytes()] += 1
        if seen[rows[at].tobytes()] <= 2:
            wanted.append(at)
    assert R._needed(rows, by_key, 2).tolist() == sorted(wanted)
