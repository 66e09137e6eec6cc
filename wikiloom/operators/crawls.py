"""Crawl bookkeeping from the request log: which crawls completed, in what
order they apply, where an interrupted crawl must resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiloom.functions.payload import page_id, unwrap_page

PAGE_SIZE = 100


def completing(log: DataFrame) -> F.Column:
    """A request that ends a crawl normally: HTTP 200 with no items."""
    return (F.col("http_status") == 200) & (F.col("result_count") == 0)


def crawl_summary(log: DataFrame) -> DataFrame:
    """One row per crawl: space, first and last request, request and failure
    counts, whether it completed and when its first completing request ran.
    Crawls apply in order of (started_at, crawl_id)."""
    done = completing(log)
    return (log.groupBy("crawl_id").agg(
        F.min("space_key").alias("space_key"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("last_request_at"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failed_requests"),
        F.coalesce(F.bool_or(done), F.lit(False)).alias("complete"),
        F.min(F.when(done, F.col("requested_at"))).alias("completed_at")))


def complete_crawls(log: DataFrame) -> DataFrame:
    """Complete crawls with their apply-order columns."""
    return (crawl_summary(log).where("complete")
            .select("crawl_id", "space_key", "started_at", "completed_at"))


def latest_complete_per_space(log: DataFrame) -> DataFrame:
    """Each space's latest complete crawl, by (started_at, crawl_id)."""
    return (complete_crawls(log).groupBy("space_key").agg(
        F.max_by("crawl_id", F.struct("started_at", "crawl_id")).alias("crawl_id")))


def item_pages(feed: DataFrame) -> DataFrame:
    """(crawl_id, item_id, page_id) per landed row; page_id is null when the
    item holds no page or the page's id is null."""
    return feed.select("crawl_id", "item_id",
                       page_id(unwrap_page("payload")).alias("page_id"))


def crawl_status(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per crawl: requests, failures, distinct items and pages landed, and
    whether it completed; drives what to load and what to restart."""
    landed = (item_pages(feed).groupBy("crawl_id").agg(
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("page_id").alias("pages")))
    return (crawl_summary(log).join(landed, "crawl_id", "left").select(
        "crawl_id", "space_key", "started_at", "last_request_at", "requests",
        "failed_requests",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        "complete"))


def resume_crawl_offsets(log: DataFrame) -> DataFrame:
    """For each incomplete crawl, the first page offset never fetched with
    HTTP 200, from which paging must resume, and the status of the crawl's
    latest request.

    The smallest missing multiple of the page size is found with joins, not by
    collecting a crawl's offsets: it is either 0 or one page past a fetched
    offset whose successor was not fetched.
    """
    summary = crawl_summary(log).where(~F.col("complete")).select("crawl_id", "space_key")
    fetched = (log.where((F.col("http_status") == 200) & (F.col("start_offset") >= 0)
                         & (F.col("start_offset") % PAGE_SIZE == 0))
               .select("crawl_id", F.col("start_offset").alias("offset")).distinct())
    candidates = (fetched.select("crawl_id", (F.col("offset") + PAGE_SIZE).alias("offset"))
                  .unionByName(summary.select("crawl_id", F.lit(0).cast("bigint").alias("offset"))))
    missing = candidates.join(fetched, ["crawl_id", "offset"], "left_anti")
    resume = missing.groupBy("crawl_id").agg(F.min("offset").alias("resume_offset"))
    last = (log.groupBy("crawl_id").agg(F.max_by(
        "http_status", F.struct("requested_at", "request_id")).alias("last_status")))
    return (summary.join(resume, "crawl_id").join(last, "crawl_id")
            .select("crawl_id", "space_key", F.col("resume_offset").cast("bigint"),
                    F.col("last_status").cast("int")))


def space_freshness(spaces: DataFrame, log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per space: complete and broken-off crawls, when it was last fully
    crawled and how many pages its latest complete crawl returned."""
    summary = crawl_summary(log)
    done = completing(log)
    last_done = (log.where(done).groupBy("space_key")
                 .agg(F.max("requested_at").alias("last_complete_at")))
    counts = summary.groupBy("space_key").agg(
        F.count_if("complete").alias("complete_crawls"),
        F.count_if(~F.col("complete")).alias("incomplete_crawls"))
    latest = latest_complete_per_space(log)
    pages_in_last = (item_pages(feed.join(latest.select("crawl_id"), "crawl_id", "left_semi"))
                     .join(latest, "crawl_id")
                     .groupBy("space_key").agg(F.count_distinct("page_id").alias("pages_in_last")))
    return (spaces.select("space_key")
            .join(counts, "space_key", "left")
            .join(last_done, "space_key", "left")
            .join(pages_in_last, "space_key", "left")
            .select("space_key",
                    F.coalesce("complete_crawls", F.lit(0)).cast("bigint").alias("complete_crawls"),
                    F.coalesce("incomplete_crawls", F.lit(0)).cast("bigint").alias("incomplete_crawls"),
                    "last_complete_at",
                    F.coalesce("pages_in_last", F.lit(0)).cast("bigint").alias("pages_in_last")))
