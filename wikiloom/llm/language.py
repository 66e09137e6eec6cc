"""Language identification by naive Bayes over hashed character n-grams.

A text is read as letters in lower case with single spaces between words. Its
runs of 1 to 4 characters are hashed into a table; per language the model holds
the log-probability of every place in the table. The languages' counts come
from all labelled documents: each task counts its own texts, and only the
counts are shuffled. The table of log-probabilities is sent to all workers,
where numpy adds up what the n-grams of a batch of texts say.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.llm.texthash import slices

LONGEST = 4            # characters of the longest n-gram
UNKNOWN = "und"
SMOOTHING = 0.1        # added to every count
_BITS = 16             # places in the table
_PAD = "\0" * (LONGEST - 1) + " "
_LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters count as spaces.
_ASCII = np.array([i if chr(i).isalpha() or i == 0 else 32 for i in range(128)], dtype=np.uint32)


def ngrams(texts: Sequence[str | None]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """(per length, the hashed n-grams of all texts in order; where each text's
    begin). Texts are set apart, so no n-gram spans two of them."""
    codes = np.frombuffer("".join(_PAD + (t or "").lower() + " " for t in texts).encode("utf-32-le", "surrogatepass"),
                          dtype=np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    kept = np.ones(len(codes), dtype=bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes = codes[kept]
    # Every text begins with the first zero after another character.
    zero = codes == 0
    starts = np.flatnonzero(zero & ~np.concatenate([[False], zero[:-1]]))

    def hashed() -> Iterator[np.ndarray]:
        padded = np.concatenate([codes, np.zeros(LONGEST, dtype=np.uint32)])
        h = np.zeros(len(codes), dtype=np.uint32)
        for n in range(LONGEST):
            h = h * np.uint32(0x01000193) + padded[n:n + len(codes)] + np.uint32(n + 1)
            yield (h * np.uint32(2654435769)) >> np.uint32(32 - _BITS)

    return hashed(), starts


@dataclass
class LanguageModel:
    """Per language its log-prior and the log-probabilities of all n-grams."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(language, its probability) of each text."""
        grams, starts = ngrams(texts)
        total = np.zeros((len(self.languages), len(texts)))
        for places in grams:
            for i, row in enumerate(self.table):
                total[i] += np.add.reduceat(row[places], starts, dtype=np.float64)
        # The n-grams of one place tell the same thing LONGEST times over.
        total = total / LONGEST + self.prior[:, None]
        best = total.argmax(axis=0)
        score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        return np.array(self.languages, dtype=object)[best], score


def _countable(text: str | None) -> str | None:
    """The text without zero characters, which set texts apart."""
    return text.replace("\0", " ") if text and "\0" in text else text


def train(docs: DataFrame) -> LanguageModel:
    """A model of the languages in ``docs`` (text, lang).

    All rows count, repeated ones too; rows with a null text or lang and texts
    without a letter are ignored. The driver receives one row of 2^16 counts
    per language. Without any labelled text the model knows no language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang")["text"]:
                total = counts.setdefault(lang, np.zeros((1 << _BITS) + 1, dtype=np.int64))
                texts = rows.map(_countable)
                for a, b in slices(texts):
                    grams, _ = ngrams(texts.iloc[a:b].tolist())
                    for places in grams:
                        total[:-1] += np.bincount(places, minlength=1 << _BITS)
                total[-1] += len(texts)
        for lang, total in counts.items():
            place = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "place": place, "n": total[place]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << _BITS) + 1, dtype=np.int64)
        total[rows["place"]] = rows["n"]
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "counts": [total.tobytes()]})

    counted = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
               .mapInPandas(count, "lang string, place int, n long")
               .groupBy("lang", "place").agg(F.sum("n").alias("n")))
    rows = sorted(counted.groupBy("lang").applyInPandas(pack, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, dtype=np.int64) for r in rows]).reshape(-1, (1 << _BITS) + 1)
    smooth = counts[:, :-1] + SMOOTHING
    return LanguageModel([r.lang for r in rows], np.log(counts[:, -1] / max(1, counts[:, -1].sum())),
                         np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a struct column (replacing one of that name) that holds the
    language of each whole text, ``lang``, and its probability, ``score``.

    Null texts and texts without a letter are UNKNOWN with score 0; so is every
    text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        readable = np.array([bool(t and _LETTER.search(t)) for t in texts], dtype=bool)
        if sent.value.languages and readable.any():
            rows, wanted = np.flatnonzero(readable), texts[readable].map(_countable)
            for a, b in slices(wanted):
                lang[rows[a:b]], score[rows[a:b]] = sent.value.predict(wanted.iloc[a:b].tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    return docs.withColumn(column, predict(F.col("text")))
