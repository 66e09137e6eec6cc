"""Landed chunk and question vectors: current rows, quality, orphans and
coverage of the chunk table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.functions.vectors import DIM, problem, usable


def vector_quality(vectors: DataFrame) -> DataFrame:
    """Every landed vector with its length and first problem ('ok' if none)."""
    return vectors.select(
        "vector_id", "chunk_id",
        F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int").alias("length"),
        problem("embedding", "dims").alias("problem"))


def latest_chunk_vectors(vectors: DataFrame) -> DataFrame:
    """Current row per chunk id: latest embedded_at, then larger vector_id.
    Malformed vectors stay if their row is the latest."""
    w = Window.partitionBy("chunk_id").orderBy(F.col("embedded_at").desc(),
                                               F.col("vector_id").desc())
    return (vectors.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("chunk_id", "vector_id", "model", "dims", "embedding", "embedded_at"))


def usable_chunk_vectors(vectors: DataFrame, dim: int = DIM, keep_model: bool = False) -> DataFrame:
    """(chunk_id, embedding[, model]) of current vectors that can be scored."""
    return (latest_chunk_vectors(vectors).where(usable("embedding", dim))
            .select("chunk_id", "embedding", *["model"] * keep_model))


def latest_question_vectors(vectors: DataFrame) -> DataFrame:
    """Current vector per question: its row with the latest embedded_at; a
    question whose latest time is shared by two rows has none."""
    w = Window.partitionBy("question_id")
    latest = (vectors.withColumn("_m", F.max("embedded_at").over(w))
              .where(F.col("embedded_at") == F.col("_m")))
    return (latest.withColumn("_n", F.count(F.lit(1)).over(w)).where("_n = 1")
            .select("question_id", "model", "embedding", "embedded_at"))


def usable_question_vectors(vectors: DataFrame, dim: int = DIM, keep_model: bool = False) -> DataFrame:
    return (latest_question_vectors(vectors).where(usable("embedding", dim))
            .select("question_id", "embedding", *["model"] * keep_model))


def embedding_drift(vectors: DataFrame) -> DataFrame:
    """Per chunk with two or more vectors, the cosine between its first and
    its latest: first by embedded_at, ties by smaller vector_id. Null when the
    two differ in model or length, or one of them cannot be scored."""
    row = F.struct("vector_id", "model", "embedding")
    pairs = (vectors.groupBy("chunk_id").agg(
        F.count("vector_id").alias("n"),
        F.min_by(row, F.struct("embedded_at", "vector_id")).alias("a"),
        F.max_by(row, F.struct("embedded_at", "vector_id")).alias("b")).where("n >= 2"))

    def sound(v: str) -> Column:
        return (F.coalesce(F.size(v), F.lit(0)) > 0) & F.forall(
            v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)

    def dot(v: str, w: str) -> Column:
        return F.aggregate(F.zip_with(v, w, lambda x, y: x.cast("double") * y.cast("double")),
                           F.lit(0.0), lambda total, x: total + x)

    a, b = "a.embedding", "b.embedding"
    comparable = ((F.col("a.model") == F.col("b.model")) & sound(a) & sound(b) & (F.size(a) == F.size(b)))
    return pairs.select("chunk_id", F.col("a.vector_id").alias("first_vector_id"),
                        F.col("b.vector_id").alias("latest_vector_id"),
                        F.when(comparable, dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))).alias("cosine"))


def orphan_embeddings(vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Landed vector rows whose chunk id names no chunk."""
    return (vectors.join(chunks.select("chunk_id"), "chunk_id", "left_anti")
            .select("vector_id", "chunk_id", "embedded_at"))


def embedding_coverage(chunks: DataFrame, vectors: DataFrame, stg: DataFrame,
                       dim: int = DIM) -> DataFrame:
    """Per chunk: 'missing', 'invalid', 'stale' (older than the page's last
    update) or 'ok', to drive re-embedding."""
    latest = latest_chunk_vectors(vectors).select(
        "chunk_id", "vector_id", "embedded_at",
        ((problem("embedding", "dims") != "ok") | (F.size("embedding") != dim)).alias("_bad"))
    updated = stg.select("page_id", "updated_at")
    status = (F.when(F.col("vector_id").isNull(), F.lit("missing"))
              .when(F.col("_bad"), F.lit("invalid"))
              .when(F.col("embedded_at") < F.col("updated_at"), F.lit("stale"))
              .otherwise(F.lit("ok")))
    return (chunks.select("chunk_id", "page_id").join(latest, "chunk_id", "left")
            .join(updated, "page_id", "left")
            .select("chunk_id", "page_id", "vector_id", status.alias("status")))
