"""Landed items that are easily misread, and tables of several files. All rows
are made up for the tests."""

import datetime
import os

from pyspark.sql import functions as F

from conftest import data_dir
from wikiloom.operators import approx, pages, vectors
from wikiloom.plans import ingest
from wikiloom.sources.tables import keep_repeated_keys
from wikiloom.streaming import feed


def _feed(spark, payloads):
    keep_repeated_keys(spark)
    return spark.createDataFrame(list(enumerate(payloads)), "item_id bigint, payload string")


def test_payloads_are_parsed_strictly(spark):
    rows = _feed(spark, ['{"id":"1","title":"t"} trailing', '{"id":"1","id":"2","title":"t"}', ' {"id":"3"}\n',
                         '{"id":"4"},"x":{"id":"5"}', '{"id":"6"}}', "", None])
    got = {r.item_id: r.page_id for r in pages.unwrap_envelope(rows).collect()}
    assert got == {0: None, 1: "2", 2: "3", 3: None, 4: None, 5: None, 6: None}


def test_batch_elements_that_are_strings_hold_no_page(spark):
    rows = _feed(spark, ['["{\\"id\\": \\"7\\"}", {"id": "8"}, {"z": 1, "a": {"id": 9}}]', "[]", '{"rows": [5, {"id": 4}]}'])
    got = sorted(map(tuple, pages.flatten_batches(rows).collect()))
    assert got == [(0, 1, "8"), (0, 2, "9"), (2, 0, "4")]


def test_streams_read_tables_of_many_files_and_late_rows(spark, scratch):
    source = data_dir("sf0.001")
    landed = spark.read.parquet(os.path.join(source, "page_feed.parquet"))
    late = landed.limit(1).select(*[
        (F.lit(10 ** 9) if c == "item_id" else F.col(c) + datetime.timedelta(days=65) if c == "landed_at" else F.col(c))
        .alias(c) for c in landed.columns])
    landed.unionByName(late).repartition(5).write.parquet(os.path.join(scratch, "page_feed.parquet"))
    spark.read.parquet(os.path.join(source, "crawl_log.parquet")).write.parquet(os.path.join(scratch, "crawl_log.parquet"))
    counts = feed.stream_feed_counts(spark, scratch)
    assert counts.agg(F.sum("items")).first()[0] == landed.select("item_id").distinct().count() + 1
    streamed = feed.stream_ingest_pages(spark, scratch)
    batch = ingest.ingest_pages(spark, scratch)
    assert streamed.count() > 0 and streamed.exceptAll(batch).count() == batch.exceptAll(streamed).count() == 0


def test_approximate_retrieval_fills_every_question(spark):
    items = spark.createDataFrame([(str(i), [float(i % 4 == j) + 0.01 * i for j in range(4)]) for i in range(12)],
                                  "chunk_id string, embedding array<float>")
    asked = spark.createDataFrame([(i, [float(i == j) for j in range(4)]) for i in range(4)],
                                  "question_id bigint, embedding array<float>")
    got = approx.approx_top_k(asked, items, 5, lists=6, probes=1)
    assert {r["count"] for r in got.groupBy("question_id").count().collect()} == {5}


def test_embedding_drift(spark):
    day = [datetime.datetime(2024, 1, d) for d in range(1, 4)]
    rows = [(1, "a", "m", [1.0, 0.0], day[0]), (2, "a", "m", [9.0], day[1]), (3, "a", "m", [0.0, 2.0], day[2]),
            (4, "b", "m", [1.0, 1.0], day[0]), (5, "b", "m", [2.0, 2.0], day[0]), (6, "c", "m", [1.0], day[0]),
            (7, "d", "m", [1.0], day[0]), (8, "d", "n", [1.0], day[1]), (9, "e", "m", None, day[0]), (10, "e", "m", [1.0], day[1])]
    df = spark.createDataFrame(rows, "vector_id bigint, chunk_id string, model string, embedding array<float>, embedded_at timestamp")
    got = {r.chunk_id: (r.first_vector_id, r.latest_vector_id, r.cosine) for r in vectors.embedding_drift(df).collect()}
    assert set(got) == {"a", "b", "d", "e"}
    assert got["a"] == (1, 3, 0.0) and abs(got["b"][2] - 1) < 1e-12 and got["d"] == (7, 8, None) and got["e"] == (9, 10, None)
