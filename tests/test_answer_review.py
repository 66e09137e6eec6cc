"""How well answers are backed by their passages, and topics of questions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiloom.operators import answer as AN
from wikiloom.operators import topics as T


def terms(text):
    return {t.lower() for t in re.findall(r"[^\W_]+", text or "")}


def test_answer_support_equals_a_plain_version(spark):
    chunks = {"a:0": ("Deploy guide", "Run the deploy job, then CHECK the logs."), "a:1": ("", "check logs deploy"),
              "b:0": (None, "Überblick über Kosten"), "c:0": ("x", "")}
    answers = [(1, "Check the logs!", ["a:1", "a:0"]), (2, "deploy deploy DEPLOY", ["a:1", "a:0"]),
               (2, "deploy deploy DEPLOY", ["a:0", "a:1"]), (3, "über, kosten; unknown", ["c:0", "b:0"]), (4, "...", ["a:0"]),
               (5, None, ["a:0"]), (6, "nothing shared", ["a:0"]), (7, "deploy", []), (8, "deploy", None), (9, "the", ["gone:1", "a:0"])]
    got = AN.answer_support(spark.createDataFrame(answers, "question_id int, answer string, chunk_ids array<string>"),
                            spark.createDataFrame([(k, *v) for k, v in chunks.items()], "chunk_id string, title string, chunk_text string"))
    want = []
    for question, answer, ids in answers:
        asked, best = terms(answer), (0.0, None)
        for i in ids or []:
            if asked and i in chunks:
                share = len(asked & (terms(chunks[i][0]) | terms(chunks[i][1]))) / len(asked)
                if share > best[0]:
                    best = share, i
        want.append((question, answer, best[1], best[0]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def sse(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


def test_question_topics_find_planted_groups(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(5, 8))
    planted = np.repeat(np.arange(5), [40, 30, 20, 10, 5])
    points = centers[planted] + rng.normal(size=(105, 8)) * 0.05
    points[1] = points[0]
    rows = [(int(i), [float(x) for x in p]) for i, p in enumerate(points)]
    hits = spark.createDataFrame([(i, r, 1.0 / (1 + i) / r) for i in range(100) for r in (1, 2)], "question_id long, rank int, score double")
    got = {r.question_id: r for r in T.question_topics(
        spark.createDataFrame(rows, "question_id long, embedding array<float>"), hits, 5).collect()}
    assert [got[i].topic for i in range(105)] == [int(g) + 1 for g in planted]
    units = points / np.linalg.norm(points, axis=1)[:, None]
    found = np.array([got[i].topic for i in range(105)])
    assert sse(units, found) <= sse(units, planted) + 0.05 * sse(units, np.zeros(105))
    assert got[0].topic_score == pytest.approx(np.mean([1 / (1 + i) for i in range(40)]))
    assert got[104].top_score is None and got[104].topic_score is None


def test_few_distinct_questions_are_topics_of_their_own(spark):
    rows = [(1, [0.0, 2.0]), (2, [0.0, 4.0]), (3, [1.0, 0.0]), (4, [1.0, 1.0])]
    none = spark.createDataFrame([], "question_id long, rank int, score double")
    questions = spark.createDataFrame(rows, "question_id long, embedding array<float>")
    got = {r.question_id: r.topic for r in T.question_topics(questions, none).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3}
    assert T.question_topics(questions.where(F.lit(False)), none).count() == 0
