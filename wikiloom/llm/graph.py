"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _linked(a: str, b: str) -> tuple[Column, Column]:
    return F.col(a).alias("u"), F.col(b).alias("v")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b), where
    component is the smallest node that can be reached.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node that it
    knows. The number of passes grows with the logarithm of the longest path.
    Each pass ends in a checkpoint. Links of a node to itself make it a
    component of its own.
    """
    alone = links.where("a = b").select(F.col("a").alias("node")).distinct()
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.unionByName(edges.select(*_linked("v", "u")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint())
    # Every node now hangs on its component's smallest node.
    own = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    roots = (edges.select(F.col("v").alias("node")).unionByName(alone).distinct()
             .join(own.select("node"), "node", "left_anti"))
    return own.unionByName(roots.select("node", F.col("node").alias("component")))
