"""Licence scan with a positional index of rare words.

Licences are known by phrases and by notices. Each is listed under its rarest
words, by their frequency over all scanned texts, with the position that the
word has in it. A text's own rare licence words are looked up there; a word at
position p that stands at offset o in a notice says that the notice would
start at p - o. A start is kept if enough of the notice's rare words, weighed
by rarity, stand at their places, and if its key phrases stand there word for
word.

All of it is column expressions on the text's own row: two scans of the texts
(one counts words, one looks licences up) and no shuffle of texts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 4
MIN_MATCH = 0.7


class Notice(NamedTuple):
    """A licence notice: its label, its words, and phrases in it that must
    stand word for word."""

    label: str
    words: str
    keys: tuple[str, ...]


# Phrases that name a licence, and their labels.
PHRASES: Mapping[str, str] = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices of common licences, lower-cased and without punctuation.
NOTICES: tuple[Notice, ...] = (
    Notice("gpl-3.0", "licensed under the gnu general public license version 3",
           ("gnu general public license version 3",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2",
           ("gnu general public license version 2",)),
    *(Notice(f"gpl-{n}.0", "under the terms of the gnu general public license as published by the free software "
             f"foundation either version {n} of the license",
             ("gnu general public license", f"either version {n} of the license")) for n in (3, 2)),
    Notice("lgpl", "the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Notice("agpl", "the terms of the gnu affero general public license", ("gnu affero general public license",)),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc-by-nd", "licensed under cc by nd", ("cc by nd",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted free of charge",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           ("permission to use copy modify",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
)


class _Entry(NamedTuple):
    label: str
    is_phrase: bool
    rare: list[tuple[int, str, float]]    # offset, word, weight (sum 1)
    keys: list[tuple[int, list[str]]]     # offset, words


def _find(words: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def words_of(text: Column) -> Column:
    """A text's words: runs of ASCII letters and digits and of all characters
    outside ASCII, lower-cased."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)


def word_rarity(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` over all texts."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    rows = (docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word"))
            .groupBy("word").count().collect())
    counts, n = {r["word"]: r["count"] for r in rows}, docs.count()
    return {w: math.log((n + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _entries(phrases: Mapping[str, str], notices: Sequence[Notice], rarity: Mapping[str, float],
             rare_words: int) -> list[_Entry]:
    out = []
    for label, text, keys, is_phrase in (
            *((label, p, (p,), True) for p, label in phrases.items()), *((*n, False) for n in notices)):
        words = text.split()
        # A phrase needs one word to be found; all its words are checked.
        places = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:1 if is_phrase else rare_words]
        total = sum(rarity[words[i]] for i in places)
        out.append(_Entry(label, is_phrase, [(i, words[i], rarity[words[i]] / total) for i in places],
                          [(_find(words, k.split()), k.split()) for k in keys]))
    return out


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES,
         rare_words: int = RARE_WORDS, min_match: float = MIN_MATCH) -> DataFrame:
    """``docs`` with the struct column ``licenses``: n_words, places (an array
    of label, is_phrase, start and match: the share, weighed by rarity, of the
    notice's rare words that stand at their places).

    Needs text; every row is kept. ``start`` counts words from 0 and is where
    the phrase or notice begins; a notice that the text holds only from some
    later word on can start before the text. Null and empty texts have no
    words and no places.
    """
    vocabulary = sorted({w for t in [*phrases, *(n.words for n in notices)] for w in t.split()})
    entries = _entries(phrases, notices, word_rarity(docs, vocabulary), rare_words)
    rare = sorted({w for e in entries for _, w, _ in e.rare})
    # The generator keeps the words as a column, computed once per text.
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "licenses"]).alias("_doc"),
                       F.explode(F.array(words_of(F.col("text")))).alias("_words"))
    words = F.col("_words")
    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(rare), F.struct(w.alias("w"), i.alias("i")))))
    rows = rows.withColumn("_hits", F.explode(F.array(hits)))

    def at(i: Column) -> Column:
        return F.when(i >= 0, F.get(words, i))

    def places(e: _Entry) -> Column:
        starts = F.array_distinct(F.concat(*[
            F.transform(F.filter("_hits", lambda h: h["w"] == w), lambda h: h["i"] - o)
            for o, w, _ in e.rare]))
        found = F.transform(starts, lambda s: F.struct(
            F.lit(e.label).alias("label"), F.lit(e.is_phrase).alias("is_phrase"), s.cast("long").alias("start"),
            sum((F.when(at(s + o) == w, F.lit(x)).otherwise(0.0) for o, w, x in e.rare), F.lit(0.0)).alias("match")))

        def holds(p: Column) -> Column:
            whole = p["match"] >= min_match
            for offset, key in e.keys:
                for i, w in enumerate(key):
                    whole = whole & F.coalesce(at((p["start"] + offset + i).cast("int")) == w, F.lit(False))
            return whole

        return F.filter(found, holds)

    none = F.array().cast("array<struct<label:string,is_phrase:boolean,start:bigint,match:double>>")
    found = F.when(F.size("_hits") == 0, none).otherwise(F.concat(*[places(e) for e in entries]))
    return rows.select("_doc.*", F.struct(F.size(words).cast("long").alias("n_words"), found.alias("places"))
                       .alias("licenses"))
