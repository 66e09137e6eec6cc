"""Knowledge-base models over the ingested pages: staging, documents,
chunks, tree and label summaries, data tests, and the orchestrated refresh.

Each function takes a SparkSession and the folder of landed tables.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from wikiloom import schemas
from wikiloom.operators import curate as M
from wikiloom.operators import dedupe as D
from wikiloom.operators import hierarchy as HY
from wikiloom.operators import history as H
from wikiloom.operators import pages as PG
from wikiloom.plans.ingest import pages_frame, run_ingest
from wikiloom.session import fresh_dir
from wikiloom.sources import snapshots
from wikiloom.sources.tables import read_table, spread

log = logging.getLogger(__name__)


def stg_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stg_pages(pages_frame(spark, tables_dir))


def documents_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table, from one read of the feed."""
    return M.dim_documents(*ingested(spark, tables_dir))


def dim_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_frame(spark, tables_dir)


def chunks_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chunk table as computed from the landed feed (lazy, unwritten)."""
    return M.fct_chunks(documents_frame(spark, tables_dir))


def stage(df: DataFrame, name: str, key: list[str] | None = None) -> DataFrame:
    """Write a derived table once to the shared folder and read it back, for
    jobs that read it more than once: later reads cost a scan instead of a
    recomputation, and a lost executor cannot force the work to be redone."""
    root = os.path.join(fresh_dir(df.sparkSession, name), name)
    return snapshots.replace(df, root, key)


def staged_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(chunks_frame(spark, tables_dir), "fct_chunks", ["chunk_id"])


def fct_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the chunk table and write it keyed by chunk_id; rows read back."""
    return staged_chunks(spark, tables_dir)


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.chunk_documents(read_table(spark, tables_dir, "documents"))


def ingested(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Pages and hierarchy tables derived from one written copy of the
    records each complete crawl contributes (one parse of the feed)."""
    chosen = stage(H.chosen_records(spread(read_table(spark, tables_dir, "page_feed")),
                                    read_table(spark, tables_dir, "crawl_log")), "chosen")
    return PG.as_page_table(PG.apply_crawls(chosen)), PG.merge_edges(chosen)


def data_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, hierarchy = ingested(spark, tables_dir)
    pages = stage(pages, "pages", ["id"])
    hierarchy = stage(hierarchy, "hierarchy", ["page_id", "ancestor_id"])
    docs = stage(M.dim_documents(pages, hierarchy).select("page_id", "n_words"), "documents", ["page_id"])
    return report_checks(M.data_checks(pages, hierarchy, docs, M.chunk_keys(docs),
                                       read_table(spark, tables_dir, "chunk_vectors")))


def report_checks(checks: DataFrame) -> DataFrame:
    """Log a failed test for every check with violations; return the rows
    (eight, so collecting them is bounded)."""
    rows = checks.collect()
    for r in rows:
        if r["violations"]:
            log.warning("data test failed: %s has %d violating rows", r["check"], r["violations"])
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def space_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = stage(documents_frame(spark, tables_dir).select("page_id", "space_key", "n_words", "updated_at"),
                 "documents", ["page_id"])
    return M.space_summary(read_table(spark, tables_dir, "spaces"), docs, M.chunk_keys(docs))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_counts(pages_frame(spark, tables_dir))


def label_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_case_variants(pages_frame(spark, tables_dir))


def dangling_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HY.dangling_parents(pages_frame(spark, tables_dir))


def page_ancestor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HY.page_ancestor_rows(pages_frame(spark, tables_dir))


def page_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HY.page_label_rows(pages_frame(spark, tables_dir))


def subtree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HY.subtree_sizes(pages_frame(spark, tables_dir))


def _stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages table written once to the shared folder, so that iterative
    jobs over it start from a short lineage."""
    root = os.path.join(fresh_dir(spark, "pages"), "pages")
    return snapshots.replace(pages_frame(spark, tables_dir).select("id", "parent_id", "ancestors"),
                             root, ["id"])


def hierarchy_closure_from_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HY.closure_from_parents(_stored_pages(spark, tables_dir))


def ancestor_path_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _stored_pages(spark, tables_dir)
    return HY.ancestor_path_mismatch(pages, HY.closure_from_parents(pages))


def duplicate_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_chunks(chunks_frame(spark, tables_dir))


def near_duplicate_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.near_duplicate_chunks(staged_chunks(spark, tables_dir))


def run_refresh(spark: SparkSession, tables_dir: str, warehouse: str) -> dict[str, str]:
    """The orchestrated refresh: ingest pages and hierarchy, build staging and
    documents, write the chunk table, then run and report the data tests.
    Each stage reads what the previous one committed."""
    roots = run_ingest(spark, spread(read_table(spark, tables_dir, "page_feed")),
                       read_table(spark, tables_dir, "crawl_log"), warehouse)
    pages = snapshots.read_latest(spark, roots["pages"], schemas.PAGE_RECORD)
    hierarchy = snapshots.read_latest(spark, roots["hierarchy"], schemas.HIERARCHY)
    docs_root = os.path.join(warehouse, "dim_documents")
    docs = snapshots.replace(M.dim_documents(pages, hierarchy), docs_root, ["page_id"])
    chunks_root = os.path.join(warehouse, "fct_chunks")
    chunks = snapshots.replace(M.fct_chunks(docs), chunks_root, ["chunk_id"])
    checks = M.data_checks(pages, hierarchy, docs, chunks,
                           read_table(spark, tables_dir, "chunk_vectors"))
    checks_root = os.path.join(warehouse, "data_checks")
    snapshots.replace(report_checks(checks), checks_root)
    return {**roots, "dim_documents": docs_root, "fct_chunks": chunks_root,
            "data_checks": checks_root}


def refresh_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    roots = run_refresh(spark, tables_dir, fresh_dir(spark, "kb"))
    return snapshots.read_latest(spark, roots["fct_chunks"])
