"""Markup cleaning, answer extraction and prompts on hand-worked inputs."""

import html
import json
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wikiloom.functions import text as T
from wikiloom.operators import answer as AN

# Input markup and the one-line text expected from it.
CASES = [
    (None, ""),
    ("", ""),
    ("<h1>Setup</h1><p>Run it.<BR/>Done</p>", "Setup Run it. Done"),
    ('<ul><li>a</li><li class="x">b</li></ul>', "- a - b"),
    ("<table><tr><th>k</th><td>v</td></tr></table>", "k v"),
    ("un<b>believ</b>able", "un believ able"),
    ("&lt;b&gt;x&lt;/b&gt; &amp;lt;", "<b>x</b> &lt;"),
    ("a&nbsp;&nbsp;b &copy 2024 &#128;", "a b © 2024 €"),
    ('<link rel="x">t', "- t"),
    ("<ac:plain-text-body><![CDATA[x = 1]]></ac:plain-text-body>", ""),
    ("<![CDATA[if a > b]]>", "b]]>"),
    ("<style>p{margin:0}</style>t", "p{margin:0} t"),
    ("a < b<br>c > d", "a d"),
    ("a&emsp;b", "a b"),
    ("a&emsp; b", "a b"),
    ("a\rb\r\nc", "a\rb c"),
    ("&emsp;a\u001f", "a"),
    ("a\r", "a"),
    ("a&#x2028;", "a"),
]


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("markup,expected", CASES)
def test_storage_to_text(spark, markup, expected):
    assert _one(spark, T.storage_to_text, markup) == expected


def test_decode_once(spark):
    assert _one(spark, T.decode_entities, "&amp;lt; &amp &am &#0; &#x110000; &#150;") == \
        "&lt; & &am � � –"
    assert _one(spark, T.decode_entities, None) is None


def test_strip_markup_keeps_entities(spark):
    assert _one(spark, T.strip_markup, "<p>a &amp; b</p><br />c") == " a &amp; b  c"


def test_normalize_whitespace(spark):
    assert _one(spark, T.normalize_whitespace, "　a\t\tb c\n") == "a b c"


_ws = st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0       　"))
_text = st.lists(st.one_of(_ws, st.sampled_from(list("ab<>/&;#lip")), st.just("<li>"),
                           st.just("&amp;"), st.just("<br>")), max_size=40).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(_text, min_size=1, max_size=8))
def test_text_laws(spark, samples):
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    for row in df.select(T.storage_to_text(F.col("v")).alias("o")).collect():
        out = row.o
        assert out is not None
        assert not (out[:1].isspace() or out[-1:].isspace())
        assert not any(a.isspace() and b.isspace() for a, b in zip(out, out[1:]))


@pytest.mark.parametrize("generated,expected", [
    ("Question: Why?\nAnswer: 42\n", "42"),
    ("Answer: a Answer: b", "b"),
    ("no marker", "no marker"),
    (None, None),
])
def test_extract_answer(spark, generated, expected):
    assert _one(spark, AN.extract_answer, generated) == expected


def test_prompt_without_hits(spark):
    df = spark.createDataFrame([(1, "Why?")], "question_id bigint, question string")
    ctx = spark.createDataFrame([], "question_id bigint, context string")
    assert AN.question_prompts(df, ctx).first().prompt == \
        "Context:\n\n\nQuestion: Why?\nAnswer:"


def test_html_module_agrees(spark):
    # The entity step is the standard library's decoder, applied once.
    s = "&lt;&amp;amp;&notit;&#x41;&#65;&bogus;"
    assert _one(spark, T.decode_entities, s) == html.unescape(s)
    assert json.dumps(_one(spark, T.decode_entities, s))


def test_answer_questions(spark):
    import os
    from conftest import data_dir
    from wikiloom.plans import answers
    rows = answers.answer_questions(spark, data_dir("sf0.01")).collect()
    questions = spark.read.parquet(os.path.join(data_dir("sf0.01"), "questions.parquet")).count()
    assert len(rows) == questions
    assert all(r.answer is not None and "Context:\n" not in r.answer for r in rows)


def test_texts_without_references_are_not_copied_to_python():
    texts = pa.array(["x" * 100_000] * 100 + [None, "a &amp; b"])
    tracemalloc.start()
    try:
        decoded = T._unescape_batch(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded.to_pylist() == ["x" * 100_000] * 100 + [None, "a & b"]
    assert peak < 100_000
