"""Each stage of the corpus pipeline on a few made-up documents."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def kept(stage, spark, docs, folder=""):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(r.doc_id for r in out.collect())


def test_toxic_documents_go(spark, scratch):
    # Made-up insults stand for toxic text.
    docs = documents(spark, [words(i) + (" you grumblewort!" if i % 8 == 0 else "") for i in range(400)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    assert kept(corpus_pipeline.drop_toxic, spark, docs, scratch) == [i for i in range(402) if i % 8 or i >= 400]


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [words(1), words(2), words(1), words(1).upper(), None, "", words(3)])
    # Texts without words are copies of one another.
    assert kept(corpus_pipeline.drop_near_duplicates, spark, docs) == [0, 1, 4, 6]


def test_documents_with_a_benchmark_item_go(spark, scratch):
    item = words(7, 20)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    docs = documents(spark, [words(1), f"{words(2)} {item} {words(3)}", None, "", item[:50]])
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, scratch) == [0, 2, 3, 4]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_files_hold_every_document(spark):
    docs = documents(spark, [words(1), None, "", words(1)])
    rows = sorted(corpus_pipeline.write_tokens(spark, docs, "").collect())
    assert [r.doc_id for r in rows] == [0, 1, 2, 3]
    assert [r.n_tokens for r in rows[1:3]] == [1, 1] and rows[0].ids_crc32 == rows[3].ids_crc32
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(4)]
