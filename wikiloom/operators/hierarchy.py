"""The page tree: child tables of the pages table, a closure rebuilt from
parent pointers, and subtree sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_ancestor_rows(pages: DataFrame) -> DataFrame:
    """One row per kept ancestor of each stored page, in path order."""
    return (pages.select(F.col("id").alias("page_id"),
                         F.posexplode("ancestors").alias("position", "a"))
            .select("page_id", F.col("position").cast("int"),
                    F.col("a.id").alias("ancestor_id"), F.col("a.title").alias("ancestor_title")))


def page_label_rows(pages: DataFrame) -> DataFrame:
    """One row per label of each stored page, order and repeats kept."""
    return (pages.select(F.col("id").alias("page_id"),
                         F.posexplode("labels").alias("position", "label"))
            .select("page_id", F.col("position").cast("int"), "label"))


def closure_from_parents(pages: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Every page's ancestor chain, found by following stored parent pointers.

    The walk from page p steps to its parent, that page's parent, and so on.
    A step to an id with no stored row still gives its row and ends the walk;
    a null parent ends it; a step back onto an id already on the walk (p
    included) ends it without a row. Each round is one distributed join of
    the open walks with the parent pointers, so the number of Spark jobs grows
    with the depth of the tree, never with its size. Every round is written
    as a reliable checkpoint, which keeps lineage short and lets a lost
    executor cost at most one round.
    """
    from wikiloom.session import shared_dir
    shared_dir(pages.sparkSession)
    parents = pages.select("id", "parent_id")
    open_walks = (parents.where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("page_id"), F.col("parent_id").alias("ancestor_id"),
        F.lit(1).cast("bigint").alias("distance"),
        F.array(F.col("id")).alias("seen")))
    done = []
    step = 0
    while True:
        step += 1
        open_walks = (open_walks.where(~F.array_contains("seen", F.col("ancestor_id")))
                      .checkpoint())
        if open_walks.isEmpty():
            break
        done.append(open_walks.select("page_id", "ancestor_id", "distance"))
        if max_steps is not None and step >= max_steps:
            break
        open_walks = (open_walks.join(parents.withColumnRenamed("id", "ancestor_id"), "ancestor_id")
                      .where(F.col("parent_id").isNotNull())
                      .select("page_id", F.col("parent_id").alias("ancestor_id"),
                              (F.col("distance") + 1).alias("distance"),
                              F.concat("seen", F.array("ancestor_id")).alias("seen")))
    if not done:
        return pages.sparkSession.createDataFrame(
            [], "page_id string, ancestor_id string, distance bigint")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def ancestor_path_mismatch(pages: DataFrame, closure: DataFrame) -> DataFrame:
    """Pages whose stored ancestor path differs from the chain built from
    parent pointers (root end first); exposes moves and stale paths."""
    pointer = (closure.groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct(-F.col("distance"), F.col("ancestor_id"))))
        .alias("_p"))
        .select("page_id", F.transform("_p", lambda s: s.getField("ancestor_id")).alias("pointer_path")))
    stored = pages.select(F.col("id").alias("page_id"),
                          F.transform("ancestors", lambda a: a.getField("id")).alias("stored_path"))
    return (stored.join(pointer, "page_id", "left")
            .select("page_id", "stored_path",
                    F.coalesce("pointer_path", F.array().cast("array<string>")).alias("pointer_path"))
            .where(~F.col("stored_path").eqNullSafe(F.col("pointer_path"))))


def subtree_sizes(pages: DataFrame) -> DataFrame:
    """Per stored page: direct children (pages whose parent_id is its id) and
    descendants (pages whose stored ancestor list names it). Each page emits
    one contribution per distinct ancestor it names (flagged when that
    ancestor is its parent), and a single partial aggregation counts them,
    so a root with most of the wiki below it is cheap."""
    ancestor_ids = F.array_distinct(F.transform("ancestors", lambda a: a.getField("id")))
    contributions = pages.select(
        "id", "parent_id",
        F.explode(F.array_union(ancestor_ids,
                                F.when(F.col("parent_id").isNotNull(), F.array("parent_id"))
                                .otherwise(F.array().cast("array<string>")))).alias("target"),
        ancestor_ids.alias("_named"))
    counts = (contributions.where(F.col("target") != F.col("id"))
              .groupBy(F.col("target").alias("page_id")).agg(
                  F.count_if(F.col("target") == F.col("parent_id")).alias("children"),
                  F.count_if(F.array_contains("_named", F.col("target"))).alias("descendants")))
    return (pages.select(F.col("id").alias("page_id")).join(counts, "page_id", "left")
            .select("page_id", F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


def dangling_parents(pages: DataFrame) -> DataFrame:
    """Stored pages whose parent id names no stored page: the parent was
    deleted, moved out of every crawled space, or never crawled."""
    ids = pages.select(F.col("id").alias("parent_id"))
    return (pages.where(F.col("parent_id").isNotNull())
            .join(ids, "parent_id", "left_anti")
            .select(F.col("id").alias("page_id"), "parent_id", "space_key"))
