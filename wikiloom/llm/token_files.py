"""Tokenised documents in compressed binary files.

A file set is a folder of Parquet files whose rows are blocks. A block holds
whole documents: their ids and lengths as columns, and their token ids as one
range-coded payload (see :mod:`wikiloom.llm.rangecoder`) that can be read, and
is checked, without any other block. Documents stand in ascending doc_id order
over the files' parts, so a reader can take any range of them.

Any storage that Spark writes to will do, and a task that is run again
replaces its own part only.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wikiloom.llm.rangecoder import decode, encode
from wikiloom.session import staged
from wikiloom.workers import once_per_worker

END_ID = 0
# Ids at which a block is closed. A longer document is a block of its own.
BLOCK_IDS = 1 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"
# Words that a worker remembers the ids of, and the longest of them.
_KNOWN_WORDS = 1 << 20
_KNOWN_CHARS = 64
_LONG_TEXT = 1 << 20

BLOCKS = "part int, block int, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, ids binary"


class _Words(dict[str, bytes]):
    """Ids of words, tokenised when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        # Byte-level vocabularies write each byte as one visible character:
        # visible Latin-1 bytes as themselves, the others from U+0100 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}
        self.space = chr(self.letters[32])
        self.assigned = set(map(chr, range(128)))

    def __missing__(self, word: str) -> bytes:
        if not self.assigned.issuperset(word):
            if any(unicodedata.category(c) == "Cn" for c in word):
                raise _UnknownCharacter
            self.assigned.update(word)
        written = (word.replace(" ", self.space) if word.isascii() and word.isprintable()
                   else word.encode().decode("latin-1").translate(self.letters))
        tokens = self.tokenize(written)
        ids = array("I", [t.id for t in tokens]).tobytes()
        if len(word) <= _KNOWN_CHARS:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class _UnknownCharacter(Exception):
    """Python and the tokenizer may class the character differently."""


def is_latin(text: str) -> bool:
    """Whether every character is below U+0100."""
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


class WordTokenizer:
    """Token ids of whole texts, with repeated words tokenised once.

    Byte-level tokenizers split a text into words by a fixed pattern and
    tokenise each alone. Texts that hold special tokens, or characters newer
    than Python's Unicode tables, go through the tokenizer whole; so do all
    texts if it splits or normalises them in another way.
    """

    # The split pattern of byte-level tokenizers.
    _pattern = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    # The same for Latin-1 texts, with their letters, numbers and white space
    # spelled out: the standard library splits them in half the time.
    _latin = re.compile(r" ?[{0}]+|'(?:[stmd]|re|ve|ll)| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+".format(
        "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"))

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        split = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                        and self.tokenizer.normalizer is None)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.by_word and not any(t in text for t in self.special):
            try:
                # The words of a very long text are not held all at once.
                pattern = self._latin if is_latin(text) else self._pattern
                words = (pattern.findall(text) if len(text) < _LONG_TEXT
                         else (m[0] for m in pattern.finditer(text)))
                return b"".join(map(self.words.__getitem__, words))
            except _UnknownCharacter:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None,
                      block_ids: int = BLOCK_IDS) -> None:
    """Writes the token ids of every whole text below ``path``, each document
    ended by END_ID.

    Needs doc_id (an integer) and text; other columns are ignored. Null and
    empty texts are a document of the end id alone. Rows that share a doc_id
    follow each other; null doc_ids come first. ``tokenizer_file`` is a
    byte-level tokenizer's JSON file on the submitting machine, by default
    TOKENIZER_FILE in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        model = f.read()
    sent, key = docs.sparkSession.sparkContext.broadcast(model), f"tokenizer-{zlib.crc32(model.encode())}"

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = once_per_worker(key, lambda: WordTokenizer(sent.value))
        end, part, block = np.array([END_ID], dtype="<u4").tobytes(), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        held = 0

        def closed() -> pd.DataFrame:
            all_ids = np.frombuffer(b"".join(ids), dtype="<u4")
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [doc_ids],
                                 "sizes": [[len(x) // 4 for x in ids]], "n_ids": [len(all_ids)],
                                 "ids": [encode(all_ids)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(tokenizer.ids(text or "") + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                held += len(ids[-1]) // 4
                if held >= block_ids:
                    yield closed()
                    ids, doc_ids, held, block = [], [], 0, block + 1
        if ids:
            yield closed()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every document of a file set:
    ``start`` counts the ids of all documents before it, ``ids`` holds its own,
    end id included, as little-endian unsigned 32-bit integers. A damaged
    block raises an error."""
    files = spark.read.schema(BLOCKS).parquet(path)
    # One row per part, then per block of a part.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = files.select("part", "block", (F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("block_start"))
    # Written first, so that it is joined to the blocks by broadcast while it is small.
    starts = staged(starts.join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("block_start")).alias("first")), "block-starts")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode(row.ids).astype("<u4")
                sizes = np.asarray(row.sizes, dtype=np.int64)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], dtype="Int64"),
                    "start": row.first + ends - sizes, "n_tokens": sizes,
                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, sizes)]})

    # A block's place is joined to the block, not to each of its decoded documents.
    return (files.join(starts, ["part", "block"]).select("first", "doc_ids", "sizes", "ids")
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary"))
