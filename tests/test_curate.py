"""Chunking, staging and the curated tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wikiloom.operators import curate as M
from wikiloom.operators import dedupe as D
from wikiloom.plans import curate


@pytest.mark.parametrize("n,chunks", [(0, 0), (1, 1), (200, 1), (201, 2), (360, 2), (361, 3)])
def test_chunk_counts(spark, n, chunks):
    text = " ".join(f"w{i}" for i in range(n))
    df = spark.createDataFrame([(1, text, "s")], "doc_id bigint, text string, source string")
    assert M.chunk_documents(df).count() == chunks


def test_chunks_cover_every_word_in_order(spark):
    text = "\t".join(f"w{i}" for i in range(777)) + "\r\n tail"
    df = spark.createDataFrame([(5, text, None)], "doc_id bigint, text string, source string")
    rows = M.chunk_documents(df).orderBy("chunk_index").collect()
    assert rows[0].chunk_id == "5:0" and rows[0].title == "/5"
    words = text.split()
    covered = []
    for r in rows:
        part = r.chunk_text.split(" ")
        start = r.chunk_index * 160
        assert part == words[start:start + 200]
        covered.extend(part)
    assert set(covered) == set(words)


def test_parse_instant(spark):
    df = spark.createDataFrame([("2024-03-01T10:00:00.123Z",), ("2024-03-01T10:00:00+02:00",),
                                ("2024-03-01T10:00:00",), ("",), ("nonsense",)], "u string")
    got = [r.t for r in df.select(M.parse_instant(F.col("u")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 0, 0, 123000), dt.datetime(2024, 3, 1, 8, 0), None, None, None]


def test_data_checks_catch_planted_faults(spark):
    pages = spark.createDataFrame([("1", None, None), ("1", "t", "9")],
                                  "id string, title string, parent_id string")
    hierarchy = spark.createDataFrame([("1", "8", 1), ("7", "1", 1)],
                                      "page_id string, ancestor_id string, level bigint")
    docs = spark.createDataFrame([("1",)], "page_id string")
    chunks = spark.createDataFrame([("1:0", "1"), ("1:0", "1"), ("2:0", "2")], "chunk_id string, page_id string")
    vectors = spark.createDataFrame([("1:0",), ("3:0",)], "chunk_id string")
    got = {r.check: r.violations for r in M.data_checks(pages, hierarchy, docs, chunks, vectors).collect()}
    assert got == {"pages_id_unique": 1, "pages_title_not_null": 1, "parent_exists": 1,
                   "hierarchy_page_exists": 1, "hierarchy_ancestor_exists": 1,
                   "chunks_id_unique": 1, "chunks_page_exists": 1, "vectors_chunk_exists": 1}


def test_duplicate_questions_ignore_case_and_space(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2), "How  to DEPLOY?"), (2, dt.datetime(2024, 1, 1), " how to deploy?\t"),
         (3, dt.datetime(2024, 1, 3), "STRASSE"), (4, dt.datetime(2024, 1, 4), "straße"),
         (5, dt.datetime(2024, 1, 5), "  "), (6, dt.datetime(2024, 1, 6), "　"), (7, dt.datetime(2024, 1, 7), None)],
        "question_id bigint, asked_at timestamp, question string")
    got = {r.norm_question: (r.n_questions, r.question_ids, r.first_asked_at)
           for r in D.duplicate_questions(df).collect()}
    assert got == {"how to deploy?": (2, [1, 2], dt.datetime(2024, 1, 1)),
                   "strasse": (2, [3, 4], dt.datetime(2024, 1, 3))}


def _jaccard(a, b):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y)


def test_near_duplicates_against_all_pairs(spark):
    chunks = curate.chunks_frame(spark, data_dir("sf0.01")).select("chunk_id", "chunk_text").collect()
    texts = {r.chunk_id: r.chunk_text for r in chunks}
    # Planted near copies (one word changed), exact copies and odd rows.
    for i, cid in enumerate(sorted(texts)[:30]):
        words = texts[cid].split()
        words[len(words) // 2] = "planted"
        texts[f"~near{i}"] = " ".join(words)
        if i % 3 == 0:
            texts[f"~copy{i}a"] = texts[cid]
            texts[f"~copy{i}b"] = texts[cid]
    texts["~short"] = "a b"
    texts["~short2"] = "A  B"
    ids = sorted(texts)
    true = {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
            if _jaccard(texts[a], texts[b]) >= 0.8}
    df = spark.createDataFrame(list(texts.items()), "chunk_id string, chunk_text string")
    got = {(r.chunk_a, r.chunk_b): r.similarity for r in D.near_duplicate_chunks(df).collect()}
    assert all(abs(s - _jaccard(texts[a], texts[b])) < 1e-12 for (a, b), s in got.items())
    assert all(s >= 0.7 for s in got.values())
    assert len(true) > 40
    assert len(true & got.keys()) >= 0.95 * len(true)


def test_label_case_variants(spark):
    pages = spark.createDataFrame(
        [("1", "ENG", ["Runbook", "ops"]), ("2", "ENG", ["runbook", "runbook"]), ("3", "OPS", ["RUNBOOK"]),
         ("4", "ENG", [])], "id string, space_key string, labels array<string>")
    got = {(r.space_key, r.folded_label): (r.variants, r.pages)
           for r in M.label_case_variants(pages).collect()}
    assert got == {("ENG", "runbook"): (["Runbook", "runbook"], 2)}


def test_dangling_parents(spark):
    from wikiloom.operators import hierarchy as HY
    pages = spark.createDataFrame([("1", None, "A"), ("2", "1", "A"), ("3", "9", "B"), ("4", "3", "B")],
                                  "id string, parent_id string, space_key string")
    assert [tuple(r) for r in HY.dangling_parents(pages).collect()] == [("3", "9", "B")]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 900), st.sampled_from([" ", "\t", "\r\n", "  ", "\n"])),
                min_size=1, max_size=4))
def test_chunks_cover_words_property(spark, docs):
    rows = [(i, sep.join(f"w{j}" for j in range(n)), "s") for i, (n, sep) in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    chunks = M.chunk_documents(df).collect()
    for i, (n, _) in enumerate(docs):
        mine = sorted((r.chunk_index, r.chunk_text) for r in chunks if r.doc_id == i)
        expected = 0 if n == 0 else len(range(0, max(n - 41, 0) + 1, 160))
        assert len(mine) == expected
        seen = [w for _, t in mine for w in t.split(" ")]
        assert set(seen) == {f"w{j}" for j in range(n)}
        assert all(len(t.split(" ")) <= 200 for _, t in mine)
