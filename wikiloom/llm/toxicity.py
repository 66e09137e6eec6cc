"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few texts are confirmed as toxic, and texts without that mark are not known to
be clean. The classifier is therefore fitted by non-negative
positive-unlabelled learning: with class prior p, positives P and unlabelled
texts U, the risk is

    p E_P[loss(+1)] + max(0, E_U[loss(-1)] - p E_P[loss(-1)])

where the second part estimates the risk on clean texts. When it turns
negative, the fit is too good to be true and the step goes the other way.

Features are hashed runs of letters, so insults are found whatever surrounds
them and inflected forms share features. Of all runs, those whose frequency
differs most between positives and unlabelled texts are kept. Whole texts are
read, for fitting and for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.llm.texthash import slices

# Most examples that a classifier is fitted on.
MAX_POSITIVE = 5000
MAX_UNLABELLED = 10000
FEATURES = 2000
RUNS = (4, 6)
CUTOFF = 0.7
_BITS = 20
# Letters count; other ASCII characters become spaces.
_LETTERS = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def letter_runs(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashed run of letters, index of its text) for runs of RUNS bytes."""
    data = [b" " + (t or "").lower().encode().translate(_LETTERS) + b" " for t in texts]
    sizes = np.array([len(d) for d in data])
    raw = np.frombuffer(b"".join(data) + b" " * max(RUNS), dtype=np.uint8).astype(np.uint32)
    n, h, out = int(sizes.sum()), np.zeros(int(sizes.sum()), dtype=np.uint32), []
    for i in range(max(RUNS)):
        h = h * np.uint32(0x01000193) + raw[i:i + n]
        if i + 1 in RUNS:
            out.append((h * np.uint32(2654435769) ^ np.uint32((i + 1) * 77777)) >> np.uint32(32 - _BITS))
    return np.concatenate(out), np.tile(np.repeat(np.arange(len(data)), sizes), len(RUNS))


@dataclass
class Classifier:
    """A linear model over the counts (at most 5) of selected letter runs."""

    slot: np.ndarray      # feature number of each hashed run, or -1
    weights: np.ndarray
    bias: float

    def counts(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, count) for the features that occur."""
        runs, text = letter_runs(texts)
        feature = self.slot[runs]
        kept = feature >= 0
        pair, count = np.unique(text[kept] * len(self.weights) + feature[kept], return_counts=True)
        return pair // len(self.weights), pair % len(self.weights), np.minimum(count, 5)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        text, feature, count = self.counts(texts)
        return _sigmoid(np.bincount(text, count * self.weights[feature], len(texts)) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _batches(texts: list[str]) -> Iterator[list[str]]:
    for a, b in slices(pd.Series(texts, dtype=object)):
        yield texts[a:b]


def _frequencies(texts: list[str]) -> np.ndarray:
    """The number of texts that hold each hashed run."""
    total = np.zeros(1 << _BITS, dtype=np.int64)
    for part in _batches(texts):
        runs, text = letter_runs(part)
        total += np.bincount(np.unique(text.astype(np.int64) << _BITS | runs) & ((1 << _BITS) - 1),
                             minlength=1 << _BITS)
    return total


def fit(positive: list[str], unlabelled: list[str], prior: float, features: int = FEATURES,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """A classifier fitted with the non-negative risk. Without positives or
    unlabelled texts every text scores the prior."""
    slot = np.full(1 << _BITS, -1)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not positive or not unlabelled:
        return Classifier(slot, np.zeros(1), float(np.log(prior / (1 - prior))))
    share_p = (_frequencies(positive) + 0.5) / (len(positive) + 1)
    share_u = (_frequencies(unlabelled) + 0.5) / (len(unlabelled) + 1)
    differs = np.abs(share_p - share_u) / np.sqrt(share_u * (1 - share_u) + 1e-9)
    chosen = np.argsort(-differs, kind="stable")[:features]
    slot[chosen] = np.arange(features)
    model = Classifier(slot, np.zeros(features), 0.0)

    def table(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        parts, start = [], 0
        for part in _batches(texts):
            text, feature, count = model.counts(part)
            parts.append((text + start, feature, count))
            start += len(part)
        return *(np.concatenate(x) for x in zip(*parts)), start

    tables = table(positive), table(unlabelled)
    w, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        gp, gu = (np.bincount(t, c * w[f], n) + w[-1] for t, f, c, n in tables)
        clean = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        up, uu = -prior * _sigmoid(gp) / len(gp), _sigmoid(gu) / len(gu)
        slopes = (-prior * _sigmoid(-gp) / len(gp) + up, uu) if clean >= 0 else (-up, -uu)
        grad = np.append(decay * w[:-1], sum(s.sum() for s in slopes))
        for (t, f, c, _), s in zip(tables, slopes):
            grad[:-1] += np.bincount(f, c * s[t], features)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def train(docs: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE,
          max_unlabelled: int = MAX_UNLABELLED) -> Classifier:
    """A classifier fitted on labelled documents.

    ``labels`` holds doc_id and toxic (1: confirmed). Its toxic documents are
    the positives. Any of its documents, whatever their mark, stand for
    unlabelled text; the share of toxic ones among them is the class prior.
    At most ``max_positive`` and ``max_unlabelled`` documents are read, chosen
    by a hash of doc_id. Rows with a null doc_id or toxic are ignored; of
    repeated labels the largest counts.
    """
    marks = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    n, toxic = marks.agg(F.count("toxic"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    order = F.xxhash64("doc_id")
    picked = (marks.where("toxic = 1").orderBy(order).limit(max_positive).select("doc_id", F.lit(True).alias("p"))
              .unionAll(marks.orderBy(order).limit(max_unlabelled).select("doc_id", F.lit(False).alias("p"))))
    # At most max_positive + max_unlabelled ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows[rows["p"].astype(bool)]["text"].tolist(), rows[~rows["p"].astype(bool)]["text"].tolist(), toxic / max(n, 1))


def with_scores(docs: DataFrame, model: Classifier, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic. Null and
    empty texts are scored like a text without any known letter run."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [sent.value.score(texts.iloc[a:b].tolist()) for a, b in slices(texts)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(column, score(F.col("text")))
