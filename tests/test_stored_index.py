"""The stored approximate index, against exact search over what it should hold."""

import math
from datetime import datetime

import numpy as np

from conftest import data_dir
from wikiloom.operators import approx as A
from wikiloom.operators import retrieve as R
from wikiloom.operators import vectors as V
from wikiloom.plans import retrieval
from wikiloom.sources import snapshots
from wikiloom.sources.tables import read_table

SCHEMA = "vector_id bigint, chunk_id string, model string, dims int, embedding array<float>, embedded_at timestamp"


def test_each_run_finds_what_exact_search_finds(spark):
    folder = data_dir("sf0.1")
    got = retrieval.update_search_index(spark, folder).toPandas()
    rows, questions = read_table(spark, folder, "chunk_vectors"), retrieval._question_vectors(spark, folder)
    for run, landed in ((1, rows.where("embedded_at < timestamp'2024-10-01 00:00:00Z'")), (2, rows)):
        exact = R.top_k_per_question(questions, V.usable_chunk_vectors(landed)).toPandas()
        mine = got[got["run"] == run]
        assert (mine.groupby("question_id").size() == 5).all() and mine["question_id"].nunique() == exact["question_id"].nunique()
        both = mine.merge(exact, on=["question_id", "chunk_id"])
        assert len(both) >= 0.9 * len(exact)
        assert np.allclose(both["score_x"], both["score_y"])


def rows_of(spark, *rows):
    return spark.createDataFrame([(i, c, "m", 2, v, datetime(2024, 1, day)) for i, c, v, day in rows], SCHEMA)


def test_newer_vectors_replace_older_ones_in_any_order(spark, scratch):
    def held():
        return {r.chunk_id: r.vector_id for r in A.indexed_vectors(spark, scratch).collect() if r.list_id != A.NO_LIST}

    questions = spark.createDataFrame([(1, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    assert A.search_index(questions, scratch).count() == 0
    A.update_index(rows_of(spark, (9, "z", None, 1)), scratch, dim=2)
    assert held() == {} and A.search_index(questions, scratch).count() == 0
    first = rows_of(spark, (1, "a", [1.0, 0.0], 2), (2, "b", [0.0, 1.0], 2), (3, "c", [1.0, 1.0], 2), (4, "c", [1.0, 2.0], 1))
    A.update_index(first, scratch, dim=2)
    centroids = A.snapshots.latest_path(spark, f"{scratch}/centroids")
    assert held() == {"a": 1, "b": 2, "c": 3}
    # b moves, c can no longer be scored, and an older a arrives late.
    A.update_index(rows_of(spark, (5, "b", [1.0, 0.1], 3), (6, "c", [math.nan, 1.0], 3), (7, "a", [0.0, 1.0], 1)), scratch, dim=2)
    A.update_index(rows_of(spark, (8, "c", [1.0, 0.0], 2)), scratch, dim=2)
    assert held() == {"a": 1, "b": 5}
    found = A.search_index(questions, scratch).orderBy("rank").collect()
    assert [(r["rank"], r.chunk_id) for r in found] == [(1, "a"), (2, "b")]
    # The lists stay, and what was added before adds no version.
    versions = snapshots.committed_versions(spark, scratch)
    A.update_index(first, scratch, dim=2)
    assert snapshots.committed_versions(spark, scratch) == versions
    assert A.snapshots.latest_path(spark, f"{scratch}/centroids") == centroids
