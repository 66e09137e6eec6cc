"""Small jobs against results worked out by hand, on rows made up for the tests."""

import datetime as dt

import pytest

from wikiloom.operators import curate, hierarchy, retrieve, vectors

DAY = dt.datetime(2024, 3, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_space_summary_counts_empty_spaces_and_empty_pages(spark):
    spaces = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("a", "small a")], "space_key string, space_name string")
    docs = spark.createDataFrame(
        [("1", "A", 201, DAY), ("2", "A", 0, DAY + dt.timedelta(1)), ("3", "A", 5, None), ("4", "gone", 9, DAY)],
        "page_id string, space_key string, n_words bigint, updated_at timestamp")
    got = rows(curate.space_summary(spaces, docs, curate.chunk_keys(docs)))
    assert got == [("A", "Alpha", 3, 206, 3, DAY + dt.timedelta(1)), ("B", "Beta", 0, 0, 0, None),
                   ("a", "small a", 0, 0, 0, None)]


@pytest.mark.parametrize("n", [0, 1, 41, 200, 201, 360, 361, 1000])
def test_chunk_keys_are_those_of_the_chunk_table(spark, n):
    docs = spark.createDataFrame([("7", "t", "w " * n, n)], "page_id string, title string, content string, n_words bigint")
    assert rows(curate.chunk_keys(docs)) == rows(curate.fct_chunks(docs).select("chunk_id", "page_id"))


def test_label_counts_compare_exactly_and_count_pages_once(spark):
    pages = spark.createDataFrame([("1", "A", ["x", "x", "X"]), ("2", "A", ["x"]), ("3", "B", ["x"]), ("4", "B", [])],
                                  "id string, space_key string, labels array<string>")
    assert rows(curate.label_counts(pages)) == [("A", "X", 1), ("A", "x", 2), ("B", "x", 1)]


def test_page_ancestor_rows_keep_path_order(spark):
    pages = spark.createDataFrame([("3", [("1", "Root"), ("2", None)]), ("1", [])],
                                  "id string, ancestors array<struct<id:string,title:string>>")
    assert rows(hierarchy.page_ancestor_rows(pages)) == [("3", 0, "1", "Root"), ("3", 1, "2", None)]


def test_duplicate_chunks_compare_text_exactly(spark):
    chunks = spark.createDataFrame([("10:0", "same"), ("9:0", "same"), ("1:0", "Same"), ("2:0", "same "), ("3:0", "é"),
                                    ("4:0", "é")], "chunk_id string, chunk_text string")
    assert rows(curate.duplicate_chunks(chunks)) == [("10:0", 2, ["10:0", "9:0"])]


def test_orphan_embeddings_count_every_row(spark):
    landed = spark.createDataFrame([(1, "1:0", DAY), (2, "1:9", DAY), (3, "1:9", DAY), (4, "8:0", DAY)],
                                   "vector_id bigint, chunk_id string, embedded_at timestamp")
    chunks = spark.createDataFrame([("1:0",), ("1:00",)], "chunk_id string")
    assert rows(vectors.orphan_embeddings(landed, chunks)) == [(2, "1:9", DAY), (3, "1:9", DAY), (4, "8:0", DAY)]


def test_context_keeps_ranks_and_drops_unknown_chunks(spark):
    hits = spark.createDataFrame([(1, r, f"{r}:0", 1.0 / r) for r in range(1, 12)] + [(2, 1, "none:0", 0.5)],
                                 "question_id bigint, rank int, chunk_id string, score double")
    chunks = spark.createDataFrame([("2:0", "Two", "b"), ("10:0", "Ten", "j"), ("1:0", None, "a")],
                                   "chunk_id string, title string, chunk_text string")
    found = retrieve.lookup_chunks(hits, chunks)
    assert rows(found) == [(1, 1, "1:0", 1.0, None, "a"), (1, 2, "2:0", 0.5, "Two", "b"), (1, 10, "10:0", 0.1, "Ten", "j")]
    questions = spark.createDataFrame([(1,), (2,)], "question_id bigint")
    assert rows(retrieve.build_context(questions, found)) == [
        (1, "Title: \nContent: a\n\nTitle: Two\nContent: b\n\nTitle: Ten\nContent: j", 3), (2, "", 0)]
