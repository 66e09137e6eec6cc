"""Retrieval jobs: cosine scoring and top-k for one question, for a whole
table of questions, scoped to spaces, between chunks, and approximately."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom.functions.text import words
from wikiloom.functions.vectors import norm
from wikiloom.operators import approx as A
from wikiloom.operators import curate as M
from wikiloom.operators import dedupe as D
from wikiloom.operators import embed as E
from wikiloom.operators import keywords as KW
from wikiloom.operators import neighbors as N
from wikiloom.operators import retrieve as R
from wikiloom.operators import topics as T
from wikiloom.operators import vectors as V
from wikiloom.plans.curate import documents_frame, stage, staged_chunks, stg_pages
from wikiloom.session import fresh_dir, staged
from wikiloom.sources.tables import read_table, table_path

TOP_K = 5


def _question_vectors(spark, d):
    return V.usable_question_vectors(read_table(spark, d, "question_vectors"))


def _chunk_vectors(spark, d):
    return V.usable_chunk_vectors(read_table(spark, d, "chunk_vectors"))


def default_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question used when none is named: the smallest question id that
    has a usable vector (a one-row DataFrame)."""
    q = _question_vectors(spark, tables_dir)
    return q.groupBy().agg(F.min("question_id").alias("question_id")).join(q, "question_id")


def chunk_scores_for_question(spark: SparkSession, tables_dir: str,
                              question_id: int | None = None) -> DataFrame:
    """Cosine score of every usable chunk vector against one question."""
    q = (default_question(spark, tables_dir) if question_id is None else
         _question_vectors(spark, tables_dir).where(F.col("question_id") == question_id))
    return R.score_blocks(q, _chunk_vectors(spark, tables_dir), None,
                          qkey="question_id", ikey="chunk_id", query_blocks=1
                          ).select("chunk_id", "score")


def top_k_chunks(spark: SparkSession, tables_dir: str, question_id: int | None = None,
                 k: int = TOP_K) -> DataFrame:
    q = (default_question(spark, tables_dir) if question_id is None else
         _question_vectors(spark, tables_dir).where(F.col("question_id") == question_id))
    return R.top_k(q, _chunk_vectors(spark, tables_dir), k, qkey="question_id",
                   ikey="chunk_id", query_blocks=1).select("rank", "chunk_id", "score")


def top_k_per_question(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return R.top_k_per_question(_question_vectors(spark, tables_dir),
                                _chunk_vectors(spark, tables_dir), k)


def question_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions grouped by meaning, and how close the wiki's best chunks come to
    those of each topic: large topics with low scores lack a page."""
    finite = F.forall("embedding", lambda x: F.abs(x) != float("inf"))
    return T.question_topics(_question_vectors(spark, tables_dir).where(finite), top_k_per_question(spark, tables_dir, 1))


def approx_top_k_per_question(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return A.approx_top_k(_question_vectors(spark, tables_dir),
                          _chunk_vectors(spark, tables_dir), k)


def space_scoped_top_k(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    questions = (_question_vectors(spark, tables_dir)
                 .join(read_table(spark, tables_dir, "questions").select("question_id", "space_key"),
                       "question_id"))
    docs = stage(documents_frame(spark, tables_dir).select("page_id", "space_key", "n_words"),
                 "documents", ["page_id"])
    chunk_spaces = M.chunk_keys(docs, "space_key").drop("page_id")
    return R.space_scoped_top_k(questions, _chunk_vectors(spark, tables_dir), chunk_spaces, k)


def related_chunks(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return N.nearest_chunks(_chunk_vectors(spark, tables_dir), k)


def lookup_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lookup_chunks(top_k_per_question(spark, tables_dir), staged_chunks(spark, tables_dir))


def build_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.build_context(read_table(spark, tables_dir, "questions"),
                           lookup_chunks(spark, tables_dir))


def duplicate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_questions(read_table(spark, tables_dir, "questions"))


def nearest_documents(spark: SparkSession, tables_dir: str, vec_id: int = 0,
                      k: int = TOP_K) -> DataFrame:
    """The k documents whose vectors are closest to stored vector ``vec_id``.

    Candidates are vectors paired with a document, of the question's length,
    with a finite non-zero norm; the question itself is a candidate too.
    """
    emb = read_table(spark, tables_dir, "embeddings")
    docs = read_table(spark, tables_dir, "documents")
    q = (emb.where(F.col("vec_id") == vec_id)
         .where(F.col("embedding").isNotNull() & (norm("embedding") > 0) & ~F.isnan(norm("embedding")))
         .select(F.col("vec_id").alias("query_id"), "embedding",
                 F.size("embedding").alias("_len")))
    items = (emb.join(docs.select(F.col("doc_id").alias("vec_id")), "vec_id", "left_semi")
             .where(F.col("embedding").isNotNull() & (norm("embedding") > 0)
                    & ~F.isnan(norm("embedding")))
             .select(F.col("vec_id").alias("doc_id"), "embedding",
                     F.size("embedding").alias("_len")))
    hits = R.top_k(q, items, k, qkey="query_id", ikey="doc_id", scope="_len", query_blocks=1)
    title = F.concat(F.coalesce("source", F.lit("")), F.lit("/"), F.col("doc_id").cast("string"))
    return (hits.join(docs, "doc_id")
            .select("rank", "doc_id", "score", title.alias("title"), "text"))


def retrieval_recall_at_k(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Per judged question, how many of its relevant chunks are retrieved."""
    marks = (spark.read.parquet(table_path(tables_dir, "relevance_judgments"))
             .select("question_id", "chunk_id").where("chunk_id IS NOT NULL").distinct())
    hits = top_k_per_question(spark, tables_dir, k).select("question_id", "chunk_id", F.lit(1).alias("hit"))
    found = (marks.join(hits, ["question_id", "chunk_id"], "left").groupBy("question_id")
             .agg(F.count("chunk_id").alias("relevant"), F.count("hit").alias("found")))
    return (read_table(spark, tables_dir, "questions").select("question_id", "asked_at").join(found, "question_id")
            .select("question_id", "asked_at", "relevant", "found", (F.col("found") > 0).alias("hit"),
                    (F.col("found") / F.col("relevant")).alias("recall")))


def hybrid_top_k(spark: SparkSession, tables_dir: str, k: int = TOP_K, depth: int = 50) -> DataFrame:
    """The k best chunks per question by keywords and vectors together, so that
    exact names and error texts are found too. Each of the two searches lists
    its ``depth`` best chunks, and their ranks are fused."""
    questions = read_table(spark, tables_dir, "questions").select("question_id", "question")
    chunks = staged_chunks(spark, tables_dir)
    asked = _question_vectors(spark, tables_dir).join(questions.select("question_id"), "question_id", "left_semi")
    stored = _chunk_vectors(spark, tables_dir).join(chunks.select("chunk_id"), "chunk_id", "left_semi")
    index = staged(KW.keyword_index(E.embedding_input(chunks)), "keyword-index")
    return KW.fuse([R.top_k_per_question(asked, stored, depth), KW.keyword_top_k(questions, index, depth)], k)


def page_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page, how many questions retrieve one of its chunks, how many
    of them as their best hit, and when one was last asked."""
    pages = stage(stg_pages(spark, tables_dir).select("page_id", "space_key", "title", "content"), "pages", ["page_id"])
    chunks = M.chunk_keys(pages.select("page_id", F.size(words("content")).alias("n_words")))
    asked = read_table(spark, tables_dir, "questions").groupBy("question_id").agg(F.max("asked_at").alias("asked_at"))
    used = (top_k_per_question(spark, tables_dir).join(chunks, "chunk_id").join(asked, "question_id")
            .groupBy("page_id", "question_id").agg(F.min("rank").alias("best"), F.max("asked_at").alias("asked_at"))
            .groupBy("page_id").agg(F.count("question_id").alias("questions"), F.count_if(F.col("best") == 1).alias("first_hits"),
                                    F.max("asked_at").alias("last_asked_at")))
    return (pages.drop("content").join(used, "page_id", "left")
            .na.fill(0, ["questions", "first_hits"]))


def update_search_index(spark: SparkSession, tables_dir: str, cuts: Sequence[str] = ("2024-10-01T00:00:00Z",),
                        k: int = TOP_K) -> DataFrame:
    """What every question finds in a stored approximate index after each run
    that adds vectors to it: one with those encoded before each moment of
    ``cuts``, then one with all."""
    root, rows = os.path.join(fresh_dir(spark, "index"), "vectors"), read_table(spark, tables_dir, "chunk_vectors")
    questions = staged(_question_vectors(spark, tables_dir), "question-vectors")
    found = []
    for run, moment in enumerate([*cuts, None], 1):
        A.update_index(rows if moment is None else rows.where(F.col("embedded_at") < F.lit(moment).cast("timestamp")), root)
        found.append(staged(A.search_index(questions, root, k).select(F.lit(run).alias("run"), "question_id", "rank", "chunk_id", "score"),
                            "found"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
