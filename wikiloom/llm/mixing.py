"""Mixing sources to target weights, exact to the word.

Every document gets a hash-random key. A source's documents, in key order,
form a sequence whose prefix sums of word counts say where its budget is cut.
The sequence is never gathered in one place: keys are uniform, so equal key
ranges hold about equal numbers of documents. Prefix sums run inside each
(source, key range) and start from the sum of the ranges before it. A source
holding a third of all documents is therefore as many tasks as its share of
the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
# Documents per key range aimed at, and the most ranges that a source has.
RANGE_DOCS = 1000
MAX_RANGE_BITS = 16


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                 max_epochs: float) -> list[float]:
    """Shares ``total`` by weight; a share stops at ``max_epochs`` times its
    source's size and the excess goes to the others by weight, until none is
    above. When all are full the rest stays unshared."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > max_epochs * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
        max_epochs: int = 3, seed: int = 20240501, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Needs the columns doc_id, text and source. The columns named by ``keep``
    (all, if None) stay, and one struct column ``mix`` is added (replacing a
    column of that name): size
    (words of the text, null: 0), source_size, target (words wanted from the
    document's source) and taken (words the mix takes, repeats counted).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` of all words; a source is repeated at most ``max_epochs``
    times. Taken words of a source sum to its target, rounded to a whole word:
    whole epochs first, then documents in random order up to the cut, where
    one document is taken in part. The order depends on doc_id and ``seed``
    only, so reruns agree; rows that share a doc_id are ordered by size and
    a hash of the text. An empty table gives an empty result; a document without words
    takes part with size 0.
    """
    spark = docs.sparkSession
    source = F.col("source").cast("string")
    n_max = (docs.groupBy(source.alias("s")).count().agg(F.max("count")).first()[0]) or 0
    bits = min(MAX_RANGE_BITS, max(0, math.ceil(math.log2(max(1, n_max / RANGE_DOCS)))))
    # Not negative, so that ranges and the order within them agree for any number of ranges.
    key = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 1)
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    range_no = F.shiftright(key, 63 - bits)
    narrow = docs.select(source.alias("s"), range_no.alias("r"), size.alias("n"))
    # One row per source and key range.
    ranges = (narrow.groupBy("s", "r").agg(F.sum("n").alias("n"))
              .withColumn("before", F.sum("n").over(
                  Window.partitionBy("s").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)))
              .select("s", "r", "n", F.coalesce("before", F.lit(0)).alias("before"))
              .checkpoint())
    totals = {row["s"]: row["n"] for row in ranges.groupBy("s").agg(F.sum("n").alias("n")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s] for s in names]
    turn = [weights[i % len(weights)] for i in range(len(names))]
    targets = fill_targets(sizes, turn, share * sum(sizes), max_epochs)
    plan = spark.createDataFrame(list(zip(names, sizes, targets)), "ps string, source_size long, target double")
    cuts = ranges.join(plan, F.col("s").eqNullSafe(F.col("ps"))).select(
        F.struct("s", "r").alias("_place"), F.struct("before", "source_size", "target").alias("_cut"))
    placed = docs.select(F.struct(*[F.col(c) for c in keep or docs.columns if c != "mix"]).alias("_row"),
                         F.struct(source.alias("s"), range_no.alias("r")).alias("_place"),
                         key.alias("_key"), size.alias("_size"),
                         F.xxhash64("text").alias("_text"))
    order = Window.partitionBy("_place").orderBy("_key", "_size", "_text").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = placed.withColumn("_local", F.coalesce(F.sum("_size").over(order), F.lit(0)))
    # The ranges' table is small: one row per thousand documents.
    joined = placed.join(cuts, "_place")
    budget = F.round("_cut.target").cast("long")
    whole = F.col("_cut.source_size")
    epochs = F.when(whole > 0, F.floor(budget / F.greatest(whole, F.lit(1)))).otherwise(0)
    rest = budget - epochs * whole - F.col("_cut.before") - F.col("_local")
    taken = epochs * F.col("_size") + F.greatest(F.lit(0), F.least(rest, F.col("_size")))
    return joined.select("_row.*", F.struct(
        F.col("_size").alias("size"), whole.alias("source_size"),
        F.col("_cut.target").alias("target"), taken.cast("long").alias("taken")).alias("mix"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents that a mix takes: one row per epoch of a document, the
    last cut to the words that the budget still holds. ``n_chars``, if there,
    is set to the length of the cut text; the column ``mix`` goes."""
    size, taken = F.col("mix.size"), F.col("mix.taken")
    copies = F.ceil(taken / F.greatest(size, F.lit(1))).cast("int")
    rows = (mixed.where(taken > 0)
            .withColumn("mix", F.explode(F.transform(
                F.sequence(F.lit(1), copies),
                lambda i: F.struct(size.alias("size"),
                                   F.least(size, taken - (i - 1) * size).alias("words"))))))
    # Up to the end of the last word taken.
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, 1, F.col("mix.words").cast("int")), "")
    is_cut = F.col("mix.words") < F.col("mix.size")
    out = rows.withColumn("text", F.when(is_cut, cut).otherwise(F.col("text")))
    if "n_chars" in mixed.columns:
        kind = mixed.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(is_cut, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.drop("mix")
