"""Prompt assembly, prompt truncation and batch answer generation.

Tokenizers and generators are pluggable factories run inside iterator
pandas UDFs, so a model loads once per Python worker and prompts move in
Arrow batches. The built-in generator is an extractive stand-in, not a
language model: it answers with the first sentence of the retrieved context.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.functions.text import strip_ws
from wikiloom.operators.keywords import terms
from wikiloom.session import staged
from wikiloom.workers import factory_key, once_per_worker

PROMPT_TOKENS = 1024
ANSWER_TOKENS = 512
MARKER = "Answer:"


def prompt(context: Column, question: Column) -> Column:
    """'Context:\\n{context}\\n\\nQuestion: {question}\\nAnswer:'."""
    return F.concat(F.lit("Context:\n"), F.coalesce(context, F.lit("")),
                    F.lit("\n\nQuestion: "), F.coalesce(question, F.lit("")),
                    F.lit("\n" + MARKER))


def extract_answer(text: Column) -> Column:
    """What follows the last 'Answer:' (all of it when there is none),
    without surrounding whitespace; null stays null."""
    return strip_ws(F.substring_index(text, MARKER, -1))


def question_prompts(questions: DataFrame, contexts: DataFrame) -> DataFrame:
    """One prompt per question; a question without hits gets an empty context."""
    return (questions.select("question_id", "question")
            .join(contexts.select("question_id", "context"), "question_id", "left")
            .select("question_id", prompt(F.col("context"), F.col("question")).alias("prompt")))


class WhitespaceTokenizer:
    """Tokens are whitespace-separated runs; offsets are character spans."""

    name = "whitespace"

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in re.finditer(r"\S+", text)]


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str, name: str = "byte-bpe"):
        from tokenizers import Tokenizer
        self.name = name
        self._tok = Tokenizer.from_file(path)
        self._tok.no_truncation()

    def spans(self, text: str) -> list[tuple[int, int]]:
        return list(self._tok.encode(text, add_special_tokens=False).offsets)


def default_tokenizer() -> Callable[[], object]:
    """What makes the tokenizer that prompts are measured with unless the
    caller names one: the byte-level BPE file in the folder that TOKENIZER_DIR
    names, if that is set where the job is submitted, else whitespace tokens.
    All workers use the one chosen there."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        return WhitespaceTokenizer
    return partial(ByteBpeTokenizer, os.path.join(folder, "byte_bpe_50k.json"))


def truncate_prompts(prompts: DataFrame, max_tokens: int = PROMPT_TOKENS,
                     tokenizer_factory: Callable[[], object] | None = None,
                     keep: str = "start") -> DataFrame:
    """Cut each prompt to ``max_tokens`` tokens. ``keep='start'`` cuts the
    end (where the question sits), as a causal model's tokenizer does;
    ``keep='end'`` cuts the start of the context instead. Adds the token
    count before cutting and a flag for cut prompts."""
    make = tokenizer_factory or default_tokenizer()
    key = factory_key(make)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tok = once_per_worker(key, make)
        for texts in batches:
            out_text, counts, flags = [], [], []
            for t in texts.fillna(""):
                spans = tok.spans(t)
                n = len(spans)
                if n <= max_tokens:
                    out_text.append(t)
                elif keep == "end":
                    out_text.append(t[spans[n - max_tokens][0]:])
                else:
                    out_text.append(t[:spans[max_tokens - 1][1]])
                counts.append(n)
                flags.append(n > max_tokens)
            yield pd.DataFrame({"text": out_text, "n_tokens": counts, "truncated": flags})

    udf = pandas_udf(cut, "text string, n_tokens int, truncated boolean")
    return (prompts.select("question_id", udf(F.col("prompt")).alias("t"))
            .select("question_id", F.col("t.text").alias("prompt"),
                    F.col("t.n_tokens").alias("n_tokens"), F.col("t.truncated").alias("truncated")))


def _start(tok, text: str, tokens: int) -> str:
    spans = tok.spans(text)
    return text if len(spans) <= tokens else text[:spans[tokens][0]]


def fit_prompt(tok, context: str, question: str, max_tokens: int = PROMPT_TOKENS) -> tuple[str, bool]:
    """The prompt of a context and a question within ``max_tokens``, and
    whether anything was cut. The context gives way first, from its end, where
    the lowest-ranked passages stand; then the question's end. The headings
    and the final 'Answer:' always stay."""
    def fits(c: str, q: str) -> tuple[str, int]:
        text = f"Context:\n{c}\n\nQuestion: {q}\n{MARKER}"
        return text, max_tokens - len(tok.spans(text))

    text, room = fits(context, question)
    if room >= 0:
        return text, False
    text, room = fits("", question)
    # Joined parts can have a few tokens more than the parts alone.
    cut_context = room >= 0
    keep = room if cut_context else len(tok.spans(question)) + room
    while keep > 0:
        kept = _start(tok, context if cut_context else question, keep)
        fitted, room = fits(kept, question) if cut_context else fits("", kept)
        if room >= 0:
            return fitted, True
        keep += room
    return (text if cut_context else fits("", "")[0]), True


def fitted_prompts(questions: DataFrame, contexts: DataFrame, max_tokens: int = PROMPT_TOKENS,
                   tokenizer_factory: Callable[[], object] | None = None) -> DataFrame:
    """One prompt per question within the generator's limit (see
    :func:`fit_prompt`), and whether it was cut.

    The prompts are written first. A task that fits prompts and generates from
    them holds two Python workers, each with its own models."""
    make = tokenizer_factory or default_tokenizer()
    key = factory_key(make)

    def fit(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tok = once_per_worker(key, make)
        for context, question in batches:
            yield pd.DataFrame([fit_prompt(tok, c or "", q or "", max_tokens) for c, q in zip(context, question)],
                               columns=["text", "truncated"])

    udf = pandas_udf(fit, "text string, truncated boolean")
    return staged(questions.select("question_id", "question")
                  .join(contexts.select("question_id", "context"), "question_id", "left")
                  .select("question_id", udf("context", "question").alias("t"))
                  .select("question_id", F.col("t.text").alias("prompt"), "t.truncated"), "prompts")


class ExtractiveGenerator:
    """Stand-in generator (not a language model): echoes the prompt and
    answers with the first sentence of the first retrieved passage; without
    context it answers that it does not know."""

    name = "extractive-stand-in"

    def generate(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            m = re.search(r"Content: (.*?)(?:(?<=[.!?])\s|\n|$)", p)
            answer = m.group(1) if m and m.group(1).strip() else "I don't know."
            out.append(f"{p} {' '.join(answer.split())}")
        return out


def generate_answers(prompts: DataFrame,
                     generator_factory: Callable[[], object] = ExtractiveGenerator,
                     max_new_tokens: int = ANSWER_TOKENS,
                     tokenizer_factory: Callable[[], object] | None = None) -> DataFrame:
    """One generated text per prompt, and the answer extracted from it. What
    follows the prompt is cut to ``max_new_tokens`` tokens."""
    key, make = factory_key(generator_factory), tokenizer_factory or default_tokenizer()
    tokenizer_key = factory_key(make)
    name = getattr(generator_factory, "name", None) or getattr(generator_factory, "__name__", "generator")

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gen, tok = once_per_worker(key, generator_factory), once_per_worker(tokenizer_key, make)
        for texts in batches:
            prompts = texts.fillna("").tolist()
            yield pd.Series([p + _start(tok, text[len(p):], max_new_tokens) if text.startswith(p) else text
                             for p, text in zip(prompts, gen.generate(prompts))], dtype=object)

    udf = pandas_udf(run, "string")
    return (prompts.select("question_id", udf(F.col("prompt")).alias("generated"))
            .select("question_id", "generated", extract_answer(F.col("generated")).alias("answer"),
                    F.lit(name).alias("model")))


def answer_support(answers: DataFrame, chunks: DataFrame) -> DataFrame:
    """(question_id, answer, chunk_id, support) per row of ``answers``
    (question_id, answer, chunk_ids in rank order): the chunk that holds the
    largest share of the answer's distinct terms in its title or text, and that
    share. Ties go to the better rank. chunk_id is null and support 0 if no chunk
    holds any.

    The answers' terms travel to the chunks, so no chunk text is copied per question.
    """
    rows = staged(answers.select("question_id", "answer", "chunk_ids", F.monotonically_increasing_id().alias("_row")),
                  "answers")
    asked = (rows.select("_row", F.array_distinct(terms(F.col("answer"))).alias("_terms"),
                         F.posexplode("chunk_ids").alias("_rank", "chunk_id")).where(F.size("_terms") > 0))
    own = F.array_distinct(terms(F.concat_ws("\n", "title", "chunk_text")))
    covered = (asked.join(chunks.select("chunk_id", own.alias("_own")), "chunk_id")
               .select("_row", "_rank", "chunk_id",
                       (F.size(F.array_intersect("_terms", "_own")) / F.size("_terms")).alias("support"))
               .where("support > 0"))
    best = covered.groupBy("_row").agg(F.max_by(F.struct("chunk_id", "support"), F.struct("support", -F.col("_rank"))).alias("_b"))
    return rows.join(best, "_row", "left").select(
        "question_id", "answer", F.col("_b.chunk_id").alias("chunk_id"), F.coalesce("_b.support", F.lit(0.0)).alias("support"))
