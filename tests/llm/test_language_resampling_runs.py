"""Language identification by held-out accuracy; importance resampling and the
search for periodic runs against plain-Python versions. All rows are made up
for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest

from wikiloom.llm import language, periodic, queries, resampling

# Made-up languages: words from these syllables.
SYLLABLES = {"aa": ["tor", "nim", "ska", "ul"], "bb": ["tor", "éla", "oui", "ch"], "cc": ["ña", "ció", "tor", "el"]}


def text_in(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))).title() for _ in range(n))


def test_languages_are_told_apart_on_texts_not_learnt(spark):
    rng = random.Random(2)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    rows = [(i, text_in(rng, x, rng.randint(4, 60)), x, "s", "x") for i, x in enumerate(langs)]
    odd = [None, "", "12 + 3 = 15!", "\0\n", text_in(rng, "bb", 60000), text_in(rng, "cc", 9)]
    schema = "doc_id long, text string, lang string, language string, score string"
    docs = spark.createDataFrame(rows + [(400 + i, t, None, None, None) for i, t in enumerate(odd)], schema)
    model = language.train(docs.where("doc_id < 200 OR doc_id >= 400"))
    assert model.languages == sorted(SYLLABLES)
    found = language.with_language(docs, model)
    assert found.columns == docs.columns
    got = {r.doc_id: r.language for r in found.collect()}
    assert sum(got[i].lang == langs[i] for i in range(200, 400)) >= 198
    assert all(0 < got[i].score <= 1 for i in range(400))
    assert [tuple(got[400 + i]) for i in range(4)] == [("und", 0.0)] * 4
    assert (got[404].lang, got[405].lang) == ("bb", "cc")
    # A text's result does not depend on the texts beside it.
    alone = language.with_language(docs.where("doc_id = 7"), model).first().language
    assert alone.lang == got[7].lang and alone.score == pytest.approx(got[7].score)
    nothing = language.train(docs.limit(0))
    assert {r.language.lang for r in language.with_language(docs, nothing).collect()} == {"und"}
    assert language.with_language(docs.limit(0), model).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def resampled(docs, target, percent, min_words):
    """{row number: (n_features, weight, score, rank)}, one text after another."""
    def counts(texts):
        out = [0] * 10000
        for t in texts:
            for f in features(t)[1]:
                out[zlib.crc32(f.encode()) % 10000] += 1
        return out

    s, t = counts(x[1] for x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    out, order = {}, []
    for i, (doc_id, text) in enumerate(docs):
        words, found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
            if len(words) >= min_words:
                order.append((-score, doc_id, i))
        out[i] = [len(found), weight, score, None]
    for rank, (_, _, i) in enumerate(sorted(order)[:percent * len(order) // 100]):
        out[i][3] = rank + 1
    return out


@pytest.mark.parametrize("target", [["The red tor, the RED ska!", None, "é"], []])
def test_resampling_equals_a_plain_version(spark, target):
    rng = random.Random(4)
    vocabulary = ["the", "Red", "tor", "ska", "É", "é", "x1", "a-b", "日本", "ul"]
    texts = [rng.choice([" ", "\n", "; ", "--"]).join(rng.choice(vocabulary) for _ in range(rng.randint(0, 40)))
             for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(300, None), (301, "red " * 9000), (None, texts[0] * 9)]
    df = spark.createDataFrame([(*d, i, "r") for i, d in enumerate(docs)], "doc_id long, text string, draw int, rank string")
    wanted = resampled(docs, target, 25, 10)
    drawn = resampling.resample(df.withColumnRenamed("draw", "row"), spark.createDataFrame([(t,) for t in target], "text string"),
                                min_words=10)
    assert drawn.columns == ["doc_id", "text", "row", "rank", "draw"]
    assert {r.row: list(r.draw) for r in drawn.collect()} == wanted
    assert sum(w[3] is not None for w in wanted.values()) > 40


def test_resampling_draws_repeated_rows_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 8, "doc_id long, text string")
    rows = resampling.resample(docs, docs.select("text"), percent=50, min_words=3).collect()
    assert sorted(r.draw["rank"] for r in rows if r.draw["rank"]) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs.select("text")).count() == 0


def brute_runs(words):
    """Every run, by trying all periods at all places."""
    out = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                out.add((i, len(run), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(6), []
    for _ in range(400):
        words = rng.choices(rng.choice(["a", "ab", "abc", "abcdefgh"]), k=rng.randint(0, 50))
        if rng.random() < 0.7 and words:
            phrase, at = words[:rng.randint(1, 9)], rng.randint(0, len(words))
            words[at:at] = phrase * rng.randint(2, 9) + phrase[:rng.randint(0, len(phrase))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    # Copies of a long text, and one that is a single run.
    texts += [None, "", " ", *[" ".join(map(str, range(700)))] * 5, "é b " * 30000]
    df = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id int, text string, repeats string")
    got = {r.doc_id: r.repeats for r in periodic.find_runs(df).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = brute_runs(words) if len(words) < 200 else []
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {j for start, length, q in runs for j in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
    last = got[len(texts) - 1]
    assert ([tuple(r) for r in last.runs], last.collapsed) == ([(0, 60000, 2)], "é b")
    assert periodic.find_runs(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic.find_runs(df, min_repeats=2)


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " * 8), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in queries.periodic_runs(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[1])[1:] == (2, 1, 8, 2, 4000, sha("1,8,2\n9,8,1\n"), sha("x a b y"))
    assert tuple(got[2])[1:] == (0, None, None, None, None, sha(""), sha(""))
