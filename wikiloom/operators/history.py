"""How the wiki changed across crawls: versions, deletions, moves, edits,
edges that no longer hold and paging drift. All of these read the records
each complete crawl contributes (one per page and crawl)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.operators.crawls import complete_crawls, item_pages
from wikiloom.operators.pages import (crawl_order, candidate_records,
                                      chosen_per_crawl, crawl_items, current_edges)


def chosen_records(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Per (page id, complete crawl), the record the crawl contributes."""
    return chosen_per_crawl(candidate_records(crawl_items(feed, complete_crawls(log))))


def page_version_history(chosen: DataFrame) -> DataFrame:
    """Per page and version: first and last fetch of a chosen record with that
    version, and how many complete crawls returned it."""
    return (chosen.groupBy(F.col("id").alias("page_id"), "version").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("crawl_id").alias("n_crawls")))


def _latest_per_space(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("space_key").orderBy(*crawl_order())
    return (complete_crawls(log).withColumn("_r", F.row_number().over(w))
            .select("space_key", "crawl_id", "started_at", "_r"))


def deleted_pages(chosen: DataFrame, log: DataFrame) -> DataFrame:
    """Pages an earlier complete crawl of a space returned but its latest
    complete crawl did not (deleted, or skipped by paging drift)."""
    latest = (_latest_per_space(log).where("_r = 1")
              .select("space_key", F.col("crawl_id").alias("latest_crawl_id")))
    last_seen = (chosen.groupBy("id", "space_key").agg(
        F.max_by(F.struct("crawl_id", "version"), F.struct("started_at", "crawl_id"))
        .alias("last")))
    return (last_seen.join(latest, "space_key")
            .where(F.col("last.crawl_id") != F.col("latest_crawl_id"))
            .select(F.col("id").alias("page_id"), "space_key",
                    F.col("last.crawl_id").alias("last_crawl_id"),
                    F.col("last.version").alias("last_version")))


def _stated_parent(chosen: DataFrame) -> F.Column:
    """Parent stated by a record: the ancestor of its highest-level edge."""
    top = F.try_element_at(
        F.array_sort(F.transform("edges", lambda e: F.struct(e["level"], e["ancestor_id"]))),
        F.lit(-1))
    return top.getField("ancestor_id")


def moved_pages(chosen: DataFrame) -> DataFrame:
    """Every change of a page's stated parent between consecutive complete
    crawls that returned it (a null parent compares as a value)."""
    w = Window.partitionBy("id").orderBy("started_at", "crawl_id")
    steps = (chosen.select("id", "crawl_id", "started_at", _stated_parent(chosen).alias("parent"))
             .withColumn("_prev", F.lag(F.struct("parent"), 1).over(w)))
    return (steps.where(F.col("_prev").isNotNull()
                        & ~F.col("_prev.parent").eqNullSafe(F.col("parent")))
            .select(F.col("id").alias("page_id"), "crawl_id",
                    F.col("_prev.parent").alias("old_parent_id"),
                    F.col("parent").alias("new_parent_id")))


def changed_pages(chosen: DataFrame, log: DataFrame) -> DataFrame:
    """Per space with two or more complete crawls: pages new, updated or gone
    between the latest crawl and the one before."""
    ranked = _latest_per_space(log).where("_r <= 2")
    both = ranked.groupBy("space_key").agg(F.count(F.lit(1)).alias("n")).where("n = 2")
    pick = ranked.join(both.select("space_key"), "space_key")
    rows = chosen.select("id", "crawl_id", "version").join(
        pick.select("crawl_id", "space_key", "_r"), "crawl_id")
    new = rows.where("_r = 1").select("id", "space_key", F.col("version").alias("new_version"))
    old = rows.where("_r = 2").select("id", "space_key", F.col("version").alias("old_version"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("new"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_version").eqNullSafe(F.col("new_version")), F.lit("updated")))
    joined = (new.withColumn("_in_new", F.lit(True))
              .join(old.withColumn("_in_old", F.lit(True)), ["id", "space_key"], "full_outer"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.col("id").alias("page_id"), "space_key", "change",
                    "old_version", "new_version"))


def stale_hierarchy_edges(hierarchy: DataFrame, current: DataFrame) -> DataFrame:
    """Stored edges that the page's current record no longer states."""
    stated = current_edges(current).select("page_id", "ancestor_id")
    return hierarchy.join(stated, ["page_id", "ancestor_id"], "left_anti")


def crawl_duplicate_items(feed: DataFrame) -> DataFrame:
    """Pages found in two or more distinct items of one crawl (any crawl,
    complete or not): offsets drifted while the crawl paged."""
    found = item_pages(feed).where(F.col("page_id").isNotNull())
    return (found.groupBy("crawl_id", "page_id")
            .agg(F.count_distinct("item_id").alias("items"))
            .where("items >= 2"))
