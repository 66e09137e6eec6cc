"""Importance resampling of documents towards a target distribution.

Documents and target texts are described by how often hashed words and pairs of
words occur in them. A document weighs the mean gain of its n-grams: the
logarithm of how much likelier each is in the target than in the documents.
Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, in proportion to their importance.

Each text is scanned once: ASCII separators become single spaces, and an
overlapped regular expression yields the span of every word and of the pair
that begins with it. The hashed n-grams are written beside the documents' rows,
so counts and weights read two bytes for each instead of the texts again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window

from wikiloom.session import staged

BUCKETS = 10000
# Letters in lower case, digits and all bytes of other characters; the rest separates words.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))
# A word from its first letter on, and the word after it.
_PAIR = regex.compile(rb"(?<![^ ])([^ ]++)(?: [^ ]++)?")
# Rows of one partition are numbered in the lower bits of Spark's row ids.
_ROW_BITS = 33


def hashed_ngrams(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and pair of words, repeats included."""
    line = b" ".join((text or "").encode().translate(_LETTERS).split())
    sums = []
    for m in _PAIR.finditer(line, overlapped=True):
        (start, end), last = m.span(1), m.end()
        sums.append(zlib.crc32(line[start:end]))
        if last > end:
            # The pair's checksum goes on from its first word's.
            sums.append(zlib.crc32(line[end:last], sums[-1]))
    return np.array(sums, dtype=np.uint32) % np.uint32(buckets)


def _counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in a table of scanned texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for grams in batch["_grams"]:
                total += np.bincount(np.frombuffer(grams, "<u2"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    # At most one row per bucket.
    rows = (scanned.select("_grams").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, how much likelier it is in the target, as a thousand times
    the logarithm, rounded down."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n)))
                    ).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with what importance resampling towards ``target`` says of each.

    Needs doc_id and text in ``docs`` and text in ``target``; the documents'
    columns named by ``keep`` (all, if None) stay, and one struct column
    ``draw`` is added (replacing a column of that name): n_features, weight,
    score and rank. Of the documents with at least ``min_words`` words,
    ``percent`` of a hundred are drawn, rounded down: those with the highest
    scores, ties to the smaller doc_id. rank counts from 1 and is null for the
    others.

    The noise depends on ``seed`` and doc_id only, so reruns agree. Null texts
    count as empty and weigh 0. Rows with a null doc_id have no score and are
    never drawn; rows that share a doc_id are drawn one by one. An empty target
    or table of documents is allowed.
    """
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")

    @pandas_udf(BinaryType())
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hashed_ngrams(t, buckets).astype("<u2").tobytes())

    row = F.struct(*[F.col(c) for c in keep or docs.columns if c != "draw"])
    scanned = staged(docs.select(row.alias("_row"), F.col("doc_id").alias("_id"), scan("text").alias("_grams")), "ngrams")
    gain = gains(_counts(scanned, buckets), _counts(target.select(scan("text").alias("_grams")), buckets))

    @pandas_udf("long")
    def weigh(grams: pd.Series) -> pd.Series:
        return grams.map(lambda g: int(gain[np.frombuffer(g, "<u2")].sum()) // (len(g) // 2) if g else 0)

    n = (F.octet_length("_grams") / 2).cast("long")
    draws = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((draws.cast("double") + 0.5) / F.lit(2.0 ** 32))))
    # A text of n words has 2n - 1 words and pairs.
    weighed = scanned.select("_row", "_id", n.alias("_n"), weigh("_grams").alias("_weight"),
                             (F.col("_id").isNotNull() & (n >= 2 * min_words - 1)).alias("_in"), noise.alias("_noise"))
    order = [F.col("_in").desc(), F.col("_score").desc(), F.col("_id").asc()]
    # In one order over all partitions, each row numbered within its own.
    ranked = staged(weighed.withColumn("_score", F.col("_weight") + F.col("_noise"))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", _ROW_BITS)
    # One row per partition.
    before = (ranked.where("_in").groupBy(part.alias("_part")).agg(F.count("_at").alias("_rows"))
              .withColumn("_upto", F.sum("_rows").over(Window.orderBy("_part"))))
    n_in = before.agg(F.max("_upto")).first()[0] or 0
    place = F.col("_upto") - F.col("_rows") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return (ranked.withColumn("_part", part).join(before, "_part", "left")
            .select("_row.*", F.struct(
                F.col("_n").alias("n_features"), F.col("_weight").alias("weight"), F.col("_score").alias("score"),
                F.when(F.col("_in") & (place <= percent * n_in // 100), place).alias("rank")).alias("draw")))
