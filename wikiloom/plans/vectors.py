"""Vector table jobs: quality and currency of landed vectors, coverage of
the chunk table, batch embedding, and replacing the stored vector table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom import schemas
from wikiloom.operators import curate as M
from wikiloom.operators import embed as E
from wikiloom.operators import vectors as V
from wikiloom.plans.curate import chunks_frame, stage, staged_chunks
from wikiloom.plans.ingest import DEFAULT_AS_OF, page_snapshot_as_of, pages_frame
from wikiloom.session import fresh_dir
from wikiloom.sources import snapshots
from wikiloom.sources.tables import read_table

log = logging.getLogger(__name__)


class OrphanVectors(ValueError):
    """Vectors that name no chunk were about to be stored."""


def _vectors(spark, d):
    return read_table(spark, d, "chunk_vectors")


def vector_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vector_quality(_vectors(spark, tables_dir))


def latest_chunk_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_chunk_vectors(_vectors(spark, tables_dir))


def orphan_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.orphan_embeddings(_vectors(spark, tables_dir), chunks_frame(spark, tables_dir))


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = stage(pages_frame(spark, tables_dir).select("id", "updated"), "pages", ["id"])
    stg = pages.select(F.col("id").alias("page_id"), M.parse_instant(F.col("updated")).alias("updated_at"))
    return V.embedding_coverage(staged_chunks(spark, tables_dir), _vectors(spark, tables_dir), stg)


def embedding_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.embedding_input(chunks_frame(spark, tables_dir))


def embed_chunks(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    return E.embed_chunks(chunks_frame(spark, tables_dir), encoder)


def embed_questions(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    return E.embed_questions(read_table(spark, tables_dir, "questions"), encoder)


def store_vectors(vectors: DataFrame, chunks: DataFrame, root: str,
                  reject_orphans: bool = True) -> DataFrame:
    """Replace the stored vector table with ``vectors`` (chunk_id, embedding)
    in one write, after checking that every chunk id names a chunk.

    Orphans are reported; with ``reject_orphans`` they are left out, else
    their presence aborts the replace and the old table stays as it was.
    The table is created by its first write.
    """
    chunk_ids = chunks.select("chunk_id").distinct()
    orphans = vectors.join(chunk_ids, "chunk_id", "left_anti")
    n_orphans = orphans.count()
    if n_orphans:
        log.warning("%d vectors name no chunk and are not stored", n_orphans)
        if not reject_orphans:
            raise OrphanVectors(f"{n_orphans} vectors name no chunk")
    kept = vectors.join(chunk_ids, "chunk_id", "left_semi").select("chunk_id", "embedding")
    return snapshots.replace(kept, root, ["chunk_id"])


def replace_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the vector table with the current landed vector of every
    chunk that exists; orphans are reported and not written."""
    latest = V.latest_chunk_vectors(_vectors(spark, tables_dir))
    root = os.path.join(fresh_dir(spark, "vectors"), "chunk_embeddings")
    return store_vectors(latest, staged_chunks(spark, tables_dir), root)


def run_embed_and_store(spark: SparkSession, chunks: DataFrame, root: str,
                        encoder=None) -> DataFrame:
    """Encode every chunk and replace the vector table under ``root``."""
    vectors = E.embed_chunks(chunks, encoder).select("chunk_id", "embedding")
    return store_vectors(vectors, chunks, root, reject_orphans=False)


def embed_and_store_chunks(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    root = os.path.join(fresh_dir(spark, "vectors"), "chunk_embeddings")
    chunks = staged_chunks(spark, tables_dir)
    return run_embed_and_store(spark, chunks, root, encoder).select(
        F.col("chunk_id"), F.col("embedding").cast(schemas.VECTOR_TABLE["embedding"].dataType))


def embedding_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each re-encoded chunk's vector moved since its first encoding."""
    return V.embedding_drift(read_table(spark, tables_dir, "chunk_vectors"))


def run_refresh_vectors(spark: SparkSession, chunks: DataFrame, root: str, encoder=None) -> DataFrame:
    """Brings the vector table under ``root`` up to date with the chunk table:
    encodes new and changed chunks, keeps the other vectors and drops those of
    chunks that are gone. The table is replaced in one write; if that fails, the
    old one stays. ``chunks`` is read several times and should be a stored table."""
    stored = snapshots.read_latest(spark, root)
    if stored is None:
        stored = spark.createDataFrame([], E.FINGERPRINTED)
    return snapshots.replace(E.refreshed_vectors(chunks, stored.select("chunk_id", "embedding", "fingerprint"), encoder),
                             root, ["chunk_id"])


def refresh_changed_embeddings(spark: SparkSession, tables_dir: str, moment: str = DEFAULT_AS_OF,
                               encoder=None) -> DataFrame:
    """The vector table after a refresh of the wiki: stored as of ``moment``
    first, then brought up to date with all crawls."""
    root = os.path.join(fresh_dir(spark, "vectors"), "chunk_embeddings")
    earlier = M.fct_chunks(M.stg_pages(page_snapshot_as_of(spark, tables_dir, moment)))
    run_refresh_vectors(spark, stage(earlier, "earlier_chunks", ["chunk_id"]), root, encoder)
    return run_refresh_vectors(spark, staged_chunks(spark, tables_dir), root, encoder).select(
        "chunk_id", "embedding", "reused")
