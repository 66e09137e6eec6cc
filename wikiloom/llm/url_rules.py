"""URL filtering by given rules and by rules mined from them.

Given rules decide some URLs. Each of those becomes a transaction of its URL's
tokens and its verdict, from which FP-growth finds token combinations that
frequently stand with one verdict; tokens that always stand together are mined
as one. The combinations that are frequent and certain enough judge the URLs
that no given rule fits. They are looked up in an inverted index that lists a
combination under its rarest token, so a URL meets few candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiloom.llm.urls import url_host, url_path
from wikiloom.session import staged


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.8


def given_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                       F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: its host's labels and its path's words."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    words = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path "), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: F.length(x) > 5)))


def token_groups(decided: DataFrame, min_support: float) -> DataFrame:
    """(item, count, members): the tokens of at least ``min_support`` of all
    rows, with those that always stand together as one item named by the
    smallest. A long fixed part of many URLs is thus one item, not a power set
    of its words. Tokens are compared by their number of rows and the sum of
    those rows' 64-bit hashes."""
    least = math.ceil(min_support * decided.count())
    place = F.xxhash64("tokens").cast("decimal(38,0)")
    return (decided.select(F.explode("tokens").alias("token"), place.alias("place"))
            .groupBy("token").agg(F.count("*").alias("count"), F.sum("place").alias("places"))
            .where(F.col("count") >= least).groupBy("count", "places")
            .agg(F.min("token").alias("item"), F.collect_list("token").alias("members"))
            .select("item", "count", "members"))


def mine_rules(decided: DataFrame, groups: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(items, members, verdict, confidence, support, rarest) of the item
    combinations that occur in at least ``min_support`` of all decided URLs,
    with one verdict in at least ``min_confidence`` of those that hold them.
    ``decided`` holds items and verdict; members are the items' tokens."""
    baskets = decided.select(F.concat("items", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    label = F.col("consequent")[0]
    rules = staged(model.associationRules.where(label.startswith("verdict ")).select(
        F.array_sort("antecedent").alias("items"), F.substring(label, 9, 1 << 30).alias("verdict"),
        "confidence", "support"), "url_rules")
    parts = (rules.select("items").distinct().select("items", F.explode("items").alias("item")).join(groups, "item")
             .groupBy("items").agg(F.min(F.struct("count", "item"))["item"].alias("rarest"),
                                   F.flatten(F.collect_list("members")).alias("members")))
    return rules.join(parts, "items")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", url: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with the struct column ``judged``: host, path, rule (the
    given rule that decides, else null), verdict, tokens (of the mined rule
    that decides, else null) and confidence.

    The given rule's verdict holds; without one, that of the mined rule with
    the highest confidence, then support, then most tokens; without any,
    ``default``. Null URLs and text without :// have an empty host and path
    and get the default. Every row is kept, repeated ones too.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parts = (pages.select(F.struct(*[F.col(c) for c in pages.columns if c != "judged"]).alias("_page"),
                          host.alias("_host"), path.alias("_path"))
             .withColumn("_given", given_rule(F.col("_host"), F.col("_path"), rules))
             .withColumn("_tokens", url_tokens(F.col("_host"), F.col("_path"))))
    decided = parts.where(F.col("_given").isNotNull()).select("_tokens", F.col("_given.verdict").alias("verdict"))
    groups = staged(token_groups(decided.select(F.col("_tokens").alias("tokens")), min_support), "url_tokens")
    # Each distinct set of tokens is turned into items, and looked up, once.
    item_of = groups.select("item", F.explode("members").alias("token"))
    sets = staged(parts.select("_tokens").distinct().select("_tokens", F.explode("_tokens").alias("token"))
                  .join(item_of, "token").groupBy("_tokens").agg(F.collect_set("item").alias("_items")), "url_items")
    baskets = decided.join(sets, "_tokens", "left").select(
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"), "verdict")
    index = staged(mine_rules(baskets, groups, min_support, min_confidence), "url_rule_index")
    asked = (parts.where(F.col("_given").isNull()).select("_tokens").distinct().join(sets, "_tokens")
             .select("_tokens", "_items", F.explode("_items").alias("rarest")))
    # A URL may hold some of an item's tokens only; those are the ones that count.
    held = F.array_intersect("_tokens", "members")
    best = F.max(F.struct("confidence", "support", F.size(held).alias("n"), "verdict", held.alias("tokens")))
    mined = (asked.join(index, "rarest").where(F.size(F.array_except("items", "_items")) == 0)
             .groupBy("_tokens").agg(best.alias("_mined")))
    undecided = F.col("_given").isNull()
    return parts.join(mined, "_tokens", "left").select("_page.*", F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_given.rule").alias("rule"),
        F.coalesce("_given.verdict", "_mined.verdict", F.lit(default)).alias("verdict"),
        F.when(undecided, F.col("_mined.tokens")).alias("tokens"),
        F.when(undecided, F.col("_mined.confidence")).alias("confidence")).alias("judged"))
