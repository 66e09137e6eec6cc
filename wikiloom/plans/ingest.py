"""Crawl ingest jobs over a tables folder: landed items to the raw pages
and hierarchy tables, plus the audits of how crawls went and what changed.

Each function takes a SparkSession and the folder holding the landed
tables (``page_feed``, ``crawl_log``, ``spaces``) and returns a DataFrame.
Functions whose purpose is to write tables do so below the session's shared
checkpoint folder and return the rows as read back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom import schemas
from wikiloom.operators import crawls as C
from wikiloom.operators import history as H
from wikiloom.operators import pages as PG
from wikiloom.session import fresh_dir
from wikiloom.sources import snapshots
from wikiloom.sources.tables import read_table, spread

log = logging.getLogger(__name__)

# A moment in the crawl year at which to show the pages table by default, as
# an instant (with its offset, so the session time zone does not move it).
DEFAULT_AS_OF = "2024-07-01T00:00:00Z"


def _feed(spark, d):
    return spread(read_table(spark, d, "page_feed"))


def _log(spark, d):
    return read_table(spark, d, "crawl_log")


def rest_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of successful REST responses as landed, once each, with the
    request's offset: the source the rest of the ingest reads."""
    feed = _feed(spark, tables_dir).dropDuplicates(["item_id"])
    ok = (_log(spark, tables_dir).where(F.col("http_status") == 200)
                    .select("request_id", "start_offset"))
    return (feed.join(ok, "request_id").select(
        "item_id", "crawl_id", "space_key", "start_offset", "position", "fetched_at", "payload"))


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.unwrap_envelope(_feed(spark, tables_dir))


def flatten_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.flatten_batches(_feed(spark, tables_dir))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.page_records(_feed(spark, tables_dir))


def page_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.page_edges(_feed(spark, tables_dir))


def crawl_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.crawl_status(_log(spark, tables_dir), _feed(spark, tables_dir))


def resume_crawl_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.resume_crawl_offsets(_log(spark, tables_dir))


def space_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.space_freshness(read_table(spark, tables_dir, "spaces"),
                             _log(spark, tables_dir), _feed(spark, tables_dir))


def crawl_duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.crawl_duplicate_items(_feed(spark, tables_dir))


def quarantine_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.quarantine_feed_items(_feed(spark, tables_dir), _log(spark, tables_dir))


def pages_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw pages table as the ingest computes it (lazy, unwritten)."""
    return PG.ingest_pages(_feed(spark, tables_dir), _log(spark, tables_dir))


def hierarchy_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw hierarchy table as the ingest computes it (lazy, unwritten)."""
    return PG.ingest_hierarchy(_feed(spark, tables_dir), _log(spark, tables_dir))


def run_ingest(spark: SparkSession, feed: DataFrame, crawl_log: DataFrame,
               warehouse: str, rebuild: bool = False) -> dict[str, str]:
    """The ingest job: merge every complete crawl into the pages and
    hierarchy tables under ``warehouse`` and write the rejected items.

    The feed is read and parsed once: the records each crawl contributes
    and the rejected items are written to one work table, and the pages,
    hierarchy and quarantine tables are all derived from that copy. Every
    table is written as a new committed version, so a job that stops
    part-way leaves the previous versions readable, and running it again
    gives the same tables (the merge is keyed and idempotent).
    """
    items = PG.crawl_items(feed, C.complete_crawls(crawl_log))
    work = os.path.join(warehouse, "_work", f"chosen-{os.urandom(6).hex()}")
    PG.chosen_with_rejects(PG.records_and_rejects(items)).write.parquet(work)
    landed = spark.read.parquet(work)
    chosen = landed.where(F.col("reason").isNull()).drop("reason")
    rejects = (landed.where(F.col("reason").isNotNull())
               .select("item_id", "crawl_id", "reason"))
    pages_root = os.path.join(warehouse, "pages")
    edges_root = os.path.join(warehouse, "hierarchy")
    quarantine_root = os.path.join(warehouse, "quarantine")
    pages, edges = PG.as_page_table(PG.apply_crawls(chosen)), PG.merge_edges(chosen)
    if not rebuild:
        # Check both tables before writing either, so a conflict leaves both as they were.
        snapshots.check_compatible(spark, pages_root, pages.schema, ["id"])
        snapshots.check_compatible(spark, edges_root, edges.schema, ["page_id", "ancestor_id"])
    snapshots.upsert(pages, pages_root, ["id"], rebuild=rebuild)
    snapshots.upsert(edges, edges_root, ["page_id", "ancestor_id"], rebuild=rebuild)
    snapshots.replace(rejects, quarantine_root, ["item_id"])
    return {"pages": pages_root, "hierarchy": edges_root, "quarantine": quarantine_root}


def run_ingest_with_rebuild(spark: SparkSession, feed: DataFrame, crawl_log: DataFrame,
                            warehouse: str) -> dict[str, str]:
    """The ingest job, rebuilding the raw tables from scratch once when the
    load would change a stored key or column type; any other error, or a
    second conflict, propagates."""
    try:
        return run_ingest(spark, feed, crawl_log, warehouse)
    except snapshots.SchemaConflict as conflict:
        log.warning("schema conflict, rebuilding the raw tables: %s", conflict)
        return run_ingest(spark, feed, crawl_log, warehouse, rebuild=True)


def ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a fresh warehouse; the pages table read back."""
    roots = run_ingest(spark, _feed(spark, tables_dir), _log(spark, tables_dir),
                       fresh_dir(spark, "ingest"))
    return snapshots.read_latest(spark, roots["pages"], schemas.PAGE_RECORD)


def ingest_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a fresh warehouse; the hierarchy table read back."""
    roots = run_ingest(spark, _feed(spark, tables_dir), _log(spark, tables_dir),
                       fresh_dir(spark, "ingest"))
    return snapshots.read_latest(spark, roots["hierarchy"], schemas.HIERARCHY)


def run_full_refresh(spark: SparkSession, feed: DataFrame, crawl_log: DataFrame,
                     warehouse: str) -> dict[str, str]:
    """Drop-and-reload: replace the pages and hierarchy tables as a whole
    with what each space's latest complete crawl returned."""
    pages, edges = PG.full_refresh(feed, crawl_log)
    pages_root = os.path.join(warehouse, "pages")
    edges_root = os.path.join(warehouse, "hierarchy")
    snapshots.replace(pages, pages_root, ["id"])
    snapshots.replace(edges, edges_root, ["page_id", "ancestor_id"])
    return {"pages": pages_root, "hierarchy": edges_root}


def full_refresh_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    roots = run_full_refresh(spark, _feed(spark, tables_dir), _log(spark, tables_dir),
                             fresh_dir(spark, "refresh"))
    return snapshots.read_latest(spark, roots["pages"], schemas.PAGE_RECORD)


def full_refresh_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    roots = run_full_refresh(spark, _feed(spark, tables_dir), _log(spark, tables_dir),
                             fresh_dir(spark, "refresh"))
    return snapshots.read_latest(spark, roots["hierarchy"], schemas.HIERARCHY)


def page_snapshot_as_of(spark: SparkSession, tables_dir: str,
                        moment: str = DEFAULT_AS_OF) -> DataFrame:
    return PG.snapshot_as_of(_feed(spark, tables_dir), _log(spark, tables_dir), moment)


def _chosen(spark, d):
    return H.chosen_records(_feed(spark, d), _log(spark, d))


def page_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.page_version_history(_chosen(spark, tables_dir))


def deleted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.deleted_pages(_chosen(spark, tables_dir), _log(spark, tables_dir))


def moved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.moved_pages(_chosen(spark, tables_dir))


def changed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.changed_pages(_chosen(spark, tables_dir), _log(spark, tables_dir))


def stale_hierarchy_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(spark, tables_dir)
    return H.stale_hierarchy_edges(PG.merge_edges(chosen), PG.apply_crawls(chosen))
