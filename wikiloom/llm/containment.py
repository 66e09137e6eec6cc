"""Benchmark decontamination: which documents hold a test item.

An item of a few dozen words inside a document of thousands has a tiny
Jaccard similarity with it, so documents are searched by containment: the
share of an item's five-word shingles that the document holds. An item of
fewer words is one shingle as a whole.

Items are partitioned by size, from one power of two of their number of
shingles to the next. Each partition has its own sketch size: an item is
sketched by its smallest shingle hashes (a bottom-k MinHash sketch), one more
than the partition's largest item can miss at the threshold. A document that
holds an item therefore always shares a hash with its sketch, and more than
one with the sketch of a smaller item: the search loses nothing.

The sketches are a table. Documents are not sketched; each whole text is
hashed where it is read, and those with hashes that a filter of fixed size
lets through are kept with these hashes, which are joined to the sketches.
Only the pairs that share enough of them are compared, by exact containment of
the shingles themselves. Documents are read once, whatever the size of the
benchmark, and those unlike any item are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiloom.llm.texthash import WORDS, shingle_hashes, slices, word_hashes
from wikiloom.session import staged

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# The filter has 2 ** FILTER_BITS bits, 8 MB, for any number of items.
FILTER_BITS = 26


def shingles(text: str, n: int) -> set[bytes]:
    """The distinct runs of ``n`` words of a text."""
    words = WORDS.findall(text.encode().lower())
    return {b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)}


def shingle_length(text: str, n: int) -> int:
    """The words in an item's shingles: ``n``, or all words of a shorter item."""
    return min(n, len(WORDS.findall(text.encode().lower())))


def sketch(hashes: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """An item's smallest hashes, and how many of them a text shares at least
    that holds ``threshold`` of all."""
    def can_miss(size: int) -> int:
        return size - math.ceil(threshold * size - 1e-9)

    hashes = np.unique(hashes)
    largest = (1 << len(hashes).bit_length()) - 1
    kept = hashes[:can_miss(largest) + 1]
    return kept, len(kept) - can_miss(len(hashes))


def sketches(items: DataFrame, threshold: float, n: int) -> DataFrame:
    """(item_id, words, hash, need) for every hash of the items' sketches:
    the words in a shingle and the least number of shared hashes."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = shingle_length(text, n)
                if words:
                    kept, need = sketch(shingle_hashes(*word_hashes([text]), words)[0], threshold)
                    yield pd.DataFrame({"item_id": [item] * len(kept), "words": words,
                                        "hash": kept.view(np.int64), "need": need})

    item = items.schema["item_id"].dataType.simpleString()
    return items.mapInPandas(search, f"item_id {item}, words int, hash long, need int").distinct()


def hash_filter(table: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every hash of ``table``, in words of 64."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    mask = F.expr("shiftleft(1L, cast(place & 63 AS int))")
    rows = (table.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
            .agg(F.bit_or(mask).alias("mask")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[[r["at"] for r in rows]] = [r["mask"] for r in rows]
    return bits.view(np.uint64)


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = MIN_CONTAINMENT,
                   n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least
    ``threshold`` of an item's distinct ``n``-word shingles.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Words are runs of letters and digits, A-Z lower-cased.
    Repeated documents and repeated items each give their own rows, and null
    ids are ids like others. An item of fewer than ``n`` words is found where
    all its words stand in a row. Null and empty texts hold nothing, and items
    without a word are never found. Empty tables give no rows.
    """
    spark = docs.sparkSession
    doc, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    wanted = items.select("item_id", "text").where(F.col("text").isNotNull())
    table = staged(sketches(wanted, threshold, n), "sketches")
    lengths = sorted(r["words"] for r in table.select("words").distinct().collect())
    sent = spark.sparkContext.broadcast(hash_filter(table))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = sent.value
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.iloc[a:b]
                words = word_hashes(part["text"].tolist())
                hits = []
                for length in lengths:
                    h, at = shingle_hashes(*words, length)
                    place = h >> np.uint64(64 - FILTER_BITS)
                    passed = (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                    hits.append(pd.DataFrame({"at": at[passed], "hash": h[passed].view(np.int64)}))
                if any(map(len, hits)):
                    found = pd.concat(hits).drop_duplicates().groupby("at")["hash"].agg(list)
                    yield part.iloc[found.index.to_numpy(dtype=np.int64)].assign(hashes=found.tolist())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, text, held = [], None, {}
            for row in batch.itertuples(index=False):
                if row.text is not text and row.text != text:
                    text, held = row.text, {}
                length = shingle_length(row.item, n)
                if length not in held:
                    held[length] = shingles(text, length)
                own = shingles(row.item, length)
                share = len(own & held[length]) / len(own) if length else 0
                if share >= threshold:
                    rows.append((row.doc_id, row.item_id, share))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment"])

    near = staged(texts.mapInPandas(look_up, f"doc_id {doc}, text string, hashes array<long>"), "near_documents")
    pairs = staged(near.select("doc_id", F.explode("hashes").alias("hash")).join(table, "hash")
                   .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"), F.min("need").alias("need"))
                   .where("shared >= need").select("doc_id", "item_id"), "candidates")
    asked = (pairs.alias("p").join(wanted.alias("i"), F.expr("p.item_id <=> i.item_id"))
             .select("p.doc_id", "p.item_id", F.col("i.text").alias("item")))
    return (near.alias("d").join(asked.alias("a"), F.expr("d.doc_id <=> a.doc_id"))
            .select("d.doc_id", "d.text", "a.item_id", "a.item")
            .mapInPandas(compare, f"doc_id {doc}, item_id {item}, containment double"))
