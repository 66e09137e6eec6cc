"""Landed crawl items to page records, ancestor edges and the merged tables.

A crawl item becomes a page record when it holds a page with an id and a
title key. Within one crawl the record kept per page id is the one with the
highest version, then the latest fetch, then the highest item id. Complete
crawls apply in order of (started_at, crawl_id): the last crawl that returned
a page decides its stored row, and stored ids never disappear. Because that
rule is a maximum over an order key, the whole history of merges is one
keyed reduction and can be computed, or recomputed after a failure, in a
single pass with one shuffle by page id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.functions import payload as P
from wikiloom.functions.text import storage_to_text
from wikiloom.operators.crawls import complete_crawls

RECORD_NO_CONTENT = [c for c in P.RECORD_COLUMNS if c != "content"]



def within_crawl() -> list[Column]:
    """Order of one crawl's records of a page, best first."""
    return [F.col("version").desc_nulls_last(), F.col("fetched_at").desc(),
            F.col("item_id").desc()]


def crawl_order() -> list[Column]:
    """Order in which crawls apply, latest first."""
    return [F.col("started_at").desc(), F.col("crawl_id").desc()]


def unwrap_envelope(feed: DataFrame) -> DataFrame:
    """Per distinct item: the id of the page found inside it, and whether
    one was found."""
    page = P.unwrap_page("payload")
    return feed.select("item_id", P.page_id(page).alias("page_id"),
                       page.isNotNull().alias("found")).dropDuplicates(["item_id"])


def flatten_batches(feed: DataFrame) -> DataFrame:
    """Per distinct item: each page found in it. A JSON array is a batch whose
    elements are unwrapped one by one; anything else is unwrapped once."""
    items = feed.select("item_id", "payload", P.parse("payload").alias("parsed"))
    # An element's text gives the order of its keys, its VARIANT their values.
    elements = F.arrays_zip(F.from_json("payload", "array<string>").alias("text"),
                            F.try_variant_get("parsed", "$", "array<variant>").alias("value"))
    single = F.array(F.struct(F.col("payload").alias("text"), F.col("parsed").alias("value")))
    is_batch = F.schema_of_variant("parsed").startswith("ARRAY")
    exploded = items.select("item_id", F.posexplode(F.when(is_batch, elements).otherwise(single)).alias("seq", "e"))
    page = P.unwrap_page(F.col("e.text"), F.col("e.value"))
    return (exploded.select("item_id", F.col("seq").cast("int"), P.page_id(page).alias("page_id"),
                            page.isNotNull().alias("found"))
            .where("found").drop("found").dropDuplicates(["item_id", "seq"]))


def reject_reason(payload: Column) -> Column:
    """Why an item cannot become a page record, or null when it can."""
    page = P.unwrap_page(payload)
    return (F.when(P.parse(payload).isNull(), F.lit("not_json"))
            .when(page.isNull() | P.page_id(page).isNull(), F.lit("no_page"))
            .when(~P.has_title_key(page), F.lit("no_title")))


def _parsed(items: DataFrame, keep: list[str]) -> DataFrame:
    return items.select(*keep, P.unwrap_page("payload").alias("page"))


def is_record(page: Column) -> Column:
    return page.isNotNull() & P.page_id(page).isNotNull() & P.has_title_key(page)


def page_records(feed: DataFrame) -> DataFrame:
    """The twelve-column page record of every distinct landed item that holds
    a page, with the defaults the ingest gives absent fields."""
    items = feed.dropDuplicates(["item_id"])
    parsed = _parsed(items, ["item_id", "space_key"])
    return (parsed.where(is_record(F.col("page")))
            .select("item_id", *P.record_columns(F.col("page"), F.col("space_key"))))


def page_edges(feed: DataFrame) -> DataFrame:
    """Ancestor edges stated by each distinct landed item that holds a page
    with an id; level is the position in the raw ancestor list."""
    items = feed.select("item_id", "payload").dropDuplicates(["item_id"])
    parsed = _parsed(items, ["item_id"])
    page = F.col("page")
    return (parsed.where(page.isNotNull() & P.page_id(page).isNotNull())
            .select("item_id", P.page_id(page).alias("page_id"),
                    F.explode(P.edge_structs(page)).alias("e"))
            .select("item_id", "page_id", "e.ancestor_id", "e.level"))


def crawl_items(feed: DataFrame, crawls: DataFrame) -> DataFrame:
    """Landed rows of the given crawls, with the crawls' order columns. The
    crawl summary (one row per crawl) is broadcast when its measured size
    allows, so a crawl that holds a large share of the feed never lands in
    one join task."""
    return feed.join(crawls.select("crawl_id", "started_at"), "crawl_id")


def candidate_records(items: DataFrame) -> DataFrame:
    """Page records of crawl items (without the cleaned text, which is added
    only to rows that are kept), with the keys that order them and the page's
    stated edges."""
    parsed = _parsed(items, ["item_id", "crawl_id", "started_at", "fetched_at", "space_key"])
    page = F.col("page")
    return (parsed.where(is_record(page)).select(
        "item_id", "crawl_id", "started_at", "fetched_at",
        *P.record_columns(page, F.col("space_key"), with_content=False),
        P.edge_structs(page).alias("edges")))


def records_and_rejects(items: DataFrame) -> DataFrame:
    """Every crawl item parsed once: a candidate record (with its edges)
    when it holds one, else the reason it is rejected. Rejected rows keep
    their item id and crawl id; their record columns are null."""
    parsed = items.select("item_id", "crawl_id", "started_at", "fetched_at", "space_key",
                          "payload", P.parse("payload").alias("_v"))
    with_page = parsed.select("*", P.unwrap_page("payload", F.col("_v")).alias("page"))
    page = F.col("page")
    reason = (F.when(F.col("_v").isNull(), F.lit("not_json"))
              .when(page.isNull() | P.page_id(page).isNull(), F.lit("no_page"))
              .when(~P.has_title_key(page), F.lit("no_title")))
    return with_page.select(
        "item_id", "crawl_id", "started_at", "fetched_at",
        *P.record_columns(page, F.col("space_key"), with_content=False),
        P.edge_structs(page).alias("edges"), reason.alias("reason"))


def chosen_with_rejects(parsed: DataFrame) -> DataFrame:
    """Per (page id, crawl) the chosen record, plus each rejected item once,
    in one pass. Rejected items are grouped by their own item id, so they
    spread over partitions instead of gathering under a null page id."""
    group = F.when(F.col("reason").isNull(), F.col("id")).otherwise(
        F.concat(F.lit("\u0001"), F.col("item_id").cast("string")))
    keyed = parsed.withColumn("_g", group)
    w = Window.partitionBy("_g", "crawl_id").orderBy(*within_crawl())
    return (keyed.repartition("_g").withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank", "_g"))


def chosen_per_crawl(candidates: DataFrame) -> DataFrame:
    """The one record per (page id, crawl) that a crawl contributes.

    Rows are hash-partitioned by page id once; the per-crawl choice and any
    later per-page step reuse that partitioning without another shuffle.
    Repeated landed rows tie on every key and collapse here as well.
    """
    w = Window.partitionBy("id", "crawl_id").orderBy(*within_crawl())
    return (candidates.repartition("id")
            .withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def apply_crawls(chosen: DataFrame) -> DataFrame:
    """Per page id, the chosen record of the last crawl that returned it."""
    w = Window.partitionBy("id").orderBy(*crawl_order())
    return (chosen.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def with_content(records: DataFrame) -> DataFrame:
    """Add the cleaned text and put the record columns in table order."""
    return records.withColumn("content", storage_to_text("content_html"))


def as_page_table(records: DataFrame) -> DataFrame:
    return with_content(records).select(*P.RECORD_COLUMNS)


def merge_edges(chosen: DataFrame) -> DataFrame:
    """The hierarchy table from every applied record: per (page, ancestor)
    the level stated by the last crawl that returned the edge; when one
    record lists the same ancestor twice, the higher level."""
    edges = chosen.select("id", "started_at", "crawl_id", F.explode("edges").alias("e"))
    return (edges.groupBy("id", F.col("e.ancestor_id").alias("ancestor_id")).agg(
        F.max_by("e.level", F.struct("started_at", "crawl_id", "e.level")).alias("level"))
        .select(F.col("id").alias("page_id"), "ancestor_id", "level"))


def current_edges(current: DataFrame) -> DataFrame:
    """The edges stated by each page's current record."""
    return (current.select(F.col("id").alias("page_id"), F.explode("edges").alias("e"))
            .select("page_id", "e.ancestor_id", "e.level"))


def ingest(feed: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records chosen per crawl over all complete crawls, plus the pages and
    hierarchy tables they merge into (lazy; nothing is written)."""
    chosen = chosen_per_crawl(candidate_records(crawl_items(feed, complete_crawls(log))))
    return chosen, as_page_table(apply_crawls(chosen)), merge_edges(chosen)


def ingest_pages(feed: DataFrame, log: DataFrame) -> DataFrame:
    return ingest(feed, log)[1]


def ingest_hierarchy(feed: DataFrame, log: DataFrame) -> DataFrame:
    return ingest(feed, log)[2]


def quarantine_feed_items(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Items of complete crawls that cannot become page records, with why."""
    items = crawl_items(feed, complete_crawls(log))
    rejected = items.select("item_id", "crawl_id",
                            reject_reason(F.col("payload")).alias("reason"))
    return rejected.where(F.col("reason").isNotNull()).dropDuplicates(["item_id"])


def full_refresh(feed: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages and hierarchy rebuilt from each space's latest complete crawl
    only; nothing from earlier crawls survives."""
    crawls = complete_crawls(log)
    w = Window.partitionBy("space_key").orderBy(*crawl_order())
    latest = crawls.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    chosen = chosen_per_crawl(candidate_records(crawl_items(feed, latest)))
    return as_page_table(apply_crawls(chosen)), merge_edges(chosen)


def snapshot_as_of(feed: DataFrame, log: DataFrame, moment) -> DataFrame:
    """The pages table as it stood at ``moment`` (a timestamp, or an
    ISO-8601 string; give strings an offset such as 'Z' to pin the instant):
    only crawls whose first completing request ran at or before it apply."""
    crawls = complete_crawls(log).where(F.col("completed_at") <= F.lit(moment).cast("timestamp"))
    chosen = chosen_per_crawl(candidate_records(crawl_items(feed, crawls)))
    return as_page_table(apply_crawls(chosen))
