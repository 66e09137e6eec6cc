"""Repeated questions and near-duplicate chunks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.functions.text import WS, strip_ws

_UDFS: dict = {}


def _casefold_udf():
    if "casefold" not in _UDFS:
        def fold(texts: pd.Series) -> pd.Series:
            return texts.map(lambda s: s if s is None else s.casefold())
        _UDFS["casefold"] = pandas_udf(fold, "string")
    return _UDFS["casefold"]


def normal_question(q: Column) -> Column:
    """Full Unicode case folding, whitespace runs to one space, trimmed."""
    return strip_ws(F.regexp_replace(_casefold_udf()(q), WS + "+", " "))


def duplicate_questions(questions: DataFrame) -> DataFrame:
    """Normal forms shared by two or more questions, with their ids and the
    first time one was asked."""
    normed = (questions.where(F.col("question").isNotNull())
              .select("question_id", "asked_at", normal_question(F.col("question")).alias("norm_question"))
              .where(F.col("norm_question") != ""))
    return (normed.groupBy("norm_question").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.array_sort(F.collect_list("question_id")).alias("question_ids"),
        F.min("asked_at").alias("first_asked_at"))
        .where("n_questions >= 2"))


SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5
MIN_SIMILARITY = 0.8


def shingles(word_array: Column, n: int = SHINGLE_WORDS) -> Column:
    """The set of runs of ``n`` consecutive words of a word array (one run
    of all words when there are fewer).

    The array is zipped with its shifted copies so that the lambda reads only
    its own element: a lambda that referred to the array itself would make
    the optimizer inline the word extraction into it, once per run.
    """
    m = F.size(word_array)
    shifted = [F.slice(word_array, i + 1, F.greatest(m - i, F.lit(0))).alias(f"w{i}")
               for i in range(n)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(m - n + 1, F.lit(1)))
    runs = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"w{i}"] for i in range(n)]))
    return F.when(m > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def lower_words(text: Column) -> Column:
    """Lower-cased words of a text (runs of characters other than space, tab,
    CR and LF)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^ \t\r\n]+"), 0)


def _minhash_udf(n: int):
    """MinHash signature of a set of 64-bit shingle hashes: for each of ``n``
    fixed random odd multipliers a and offsets b, the minimum of
    (a * h + b) mod 2^64 over the set, computed in numpy per Arrow batch."""
    key = f"minhash-{n}"
    if key not in _UDFS:
        rng = np.random.default_rng(20240101)
        mult = rng.integers(1, 2**63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        add = rng.integers(0, 2**63, size=n, dtype=np.uint64)

        def sig(hashes: pd.Series) -> pd.Series:
            out = []
            with np.errstate(over="ignore"):
                for h in hashes:
                    h = np.asarray(h, dtype=np.int64).view(np.uint64)
                    out.append((np.outer(mult, h) + add[:, None]).min(axis=1).view(np.int64))
            return pd.Series(out)

        _UDFS[key] = pandas_udf(sig, "array<bigint>")
    return _UDFS[key]


def near_duplicate_chunks(chunks: DataFrame, threshold: float = MIN_SIMILARITY,
                          bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs of chunks whose shingle sets have Jaccard similarity at least
    ``threshold``, found by MinHash banding and verified exactly.

    Chunks with the same lower-cased word sequence (hence the same shingle
    set) are first collapsed to one representative, so a passage copied a
    thousand times is shingled and hashed once and does not flood its
    buckets; its copies are paired back at the end, since every such pair
    belongs in the result. Candidates come from band buckets; each
    is verified by exact Jaccard on the shingle strings, so no returned pair
    is below the threshold. With 20 bands of 5 rows a pair at 0.8 is missed
    with probability below 0.001.
    """
    sets = (chunks.select("chunk_id", lower_words(F.col("chunk_text")).alias("_w"))
            .where(F.size("_w") > 0)
            .withColumn("_set", F.sha2(F.array_join("_w", " "), 256)))
    reps = (sets.groupBy("_set").agg(F.min("chunk_id").alias("rep"), F.first("_w").alias("_w"))
            .select("rep", "_set", shingles(F.col("_w")).alias("sh")))
    hashed = reps.select("rep", F.transform("sh", lambda s: F.xxhash64(s)).alias("_h"))
    signed = hashed.select("rep", _minhash_udf(bands * rows)(F.col("_h")).alias("sig"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.struct(
        b.alias("band"), F.xxhash64(b, F.slice("sig", b * rows + 1, rows)).alias("key")))
    buckets = signed.select("rep", F.explode(keys).alias("k")).select("rep", "k.band", "k.key")
    a = buckets.select(F.col("rep").alias("a"), "band", "key")
    b = buckets.select(F.col("rep").alias("b"), "band", "key")
    cands = a.join(b, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = reps.select(F.col("rep").alias("a"), F.col("sh").alias("sa"))
    sb = reps.select(F.col("rep").alias("b"), F.col("sh").alias("sb"))
    jac = (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).cast("double")
    rep_pairs = (cands.join(sa, "a").join(sb, "b").select("a", "b", jac.alias("similarity"))
                 .where(F.col("similarity") >= threshold))
    members = sets.join(reps.select("_set", "rep"), "_set").select("rep", "chunk_id")
    ma = members.select(F.col("rep").alias("a"), F.col("chunk_id").alias("x"))
    mb = members.select(F.col("rep").alias("b"), F.col("chunk_id").alias("y"))
    across = rep_pairs.join(ma, "a").join(mb, "b").select("x", "y", "similarity")
    within = (ma.join(mb.withColumnRenamed("b", "a"), "a").where(F.col("x") != F.col("y"))
              .select("x", "y", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return (pairs.select(F.least("x", "y").alias("chunk_a"), F.greatest("x", "y").alias("chunk_b"),
                         "similarity")
            .where(F.col("chunk_a") < F.col("chunk_b")).dropDuplicates(["chunk_a", "chunk_b"]))
