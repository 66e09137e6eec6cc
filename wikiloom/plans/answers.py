"""Question answering over the knowledge base: prompts, truncation,
generation and answer extraction, as batch jobs over the questions table."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom.operators import answer as AN
from wikiloom.operators import embed as E
from wikiloom.operators import retrieve as R
from wikiloom.operators import vectors as V
from wikiloom.operators import curate as M
from wikiloom.plans.curate import stage, staged_chunks
from wikiloom.plans.ingest import page_snapshot_as_of
from wikiloom.plans.retrieval import build_context
from wikiloom.plans.vectors import run_embed_and_store
from wikiloom.session import fresh_dir, staged
from wikiloom.sources import snapshots
from wikiloom.sources.tables import read_table


def question_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.question_prompts(read_table(spark, tables_dir, "questions"),
                               build_context(spark, tables_dir))


def truncate_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.truncate_prompts(question_prompts(spark, tables_dir))


def generate_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per question, from a prompt that fits the generator."""
    return AN.generate_answers(AN.fitted_prompts(read_table(spark, tables_dir, "questions"),
                                                 build_context(spark, tables_dir)))


def extract_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers taken from generated texts; assistant turns of the
    conversations table stand in for generated texts."""
    conv = read_table(spark, tables_dir, "conversations")
    return (conv.where(F.col("role") == "assistant")
            .select("conv_id", "turn", AN.extract_answer(F.col("text")).alias("answer")))


def answer_from_tables(questions: DataFrame, chunks: DataFrame, chunk_vectors: DataFrame,
                       question_vectors: DataFrame, generator_factory=AN.ExtractiveGenerator,
                       k: int = 5, tokenizer_factory=None) -> DataFrame:
    """Answers a table of questions from stored tables alone: ``chunks``
    (chunk_id, title, chunk_text) and vectors of chunks (chunk_id, embedding)
    and questions (question_id, embedding) that come from one model.

    One row per question: question_id, question, answer, n_hits, top_score
    (null without hits), truncated and model. Questions without a usable vector
    are answered from an empty context.
    """
    hits = staged(R.top_k_per_question(question_vectors, chunk_vectors, k), "hits")
    context = R.build_context(questions, R.lookup_chunks(hits, chunks))
    prompts = AN.fitted_prompts(questions, context, tokenizer_factory=tokenizer_factory)
    answers = AN.generate_answers(prompts, generator_factory)
    found = hits.groupBy("question_id").agg(F.count("chunk_id").cast("int").alias("n_hits"),
                                            F.max("score").alias("top_score"))
    return (questions.select("question_id", "question").join(answers, "question_id")
            .join(prompts.select("question_id", "truncated"), "question_id")
            .join(found, "question_id", "left")
            .select("question_id", "question", "answer", F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                    "top_score", "truncated", "model"))


def _usable(vectors: DataFrame, key: str, dim: int) -> DataFrame:
    return vectors.where(V.usable("embedding", dim)).select(key, "embedding")


def answer_questions(spark: SparkSession, tables_dir: str, encoder=None,
                     generator_factory=AN.ExtractiveGenerator, k: int = 5) -> DataFrame:
    """The question-answering entry point: questions and chunks are encoded by
    one model, the k most similar chunks of each question are its context, and
    one answer is generated and extracted per question."""
    encoder = encoder or E.HashedBagOfWords()
    questions = read_table(spark, tables_dir, "questions")
    chunks = staged_chunks(spark, tables_dir)
    # Vectors are read several times, so they are written first: a text is encoded once.
    return answer_from_tables(
        questions, chunks, _usable(staged(E.embed_chunks(chunks, encoder), "chunk-vectors"), "chunk_id", encoder.dim),
        _usable(staged(E.embed_questions(questions, encoder), "question-vectors"), "question_id", encoder.dim),
        generator_factory, k).select("question_id", "answer")


ANSWERS = "question_id bigint, run int, top_score double, answer string"


def answer_new(questions: DataFrame, chunks: DataFrame, chunk_vectors: DataFrame, root: str, encoder=None,
               generator_factory=AN.ExtractiveGenerator, k: int = 5) -> DataFrame:
    """Answers the questions that have no stored answer yet and adds the answers
    to the table under ``root``; returns the whole table (ANSWERS).

    ``chunks`` and ``chunk_vectors`` are stored tables, the vectors made by
    ``encoder``. ``run`` counts the runs that answered something. A question_id
    is answered once, however many rows have it. Without a new question no model
    runs and nothing is written. One run at a time is assumed.
    """
    spark, encoder = questions.sparkSession, encoder or E.HashedBagOfWords()
    answered = snapshots.read_all(spark, root, ANSWERS)
    new = staged(questions.select("question_id", "question").dropDuplicates(["question_id"])
                 .join(answered, "question_id", "left_anti"), "new-questions")
    if new.isEmpty():
        return answered
    run = len(snapshots.committed_versions(spark, root)) + 1
    answers = answer_from_tables(new, chunks, _usable(chunk_vectors, "chunk_id", encoder.dim),
                                 _usable(staged(E.embed_questions(new, encoder), "question-vectors"), "question_id",
                                         encoder.dim), generator_factory, k)
    snapshots.write_version(answers.select("question_id", F.lit(run).alias("run"), "top_score", "answer"), root)
    return snapshots.read_all(spark, root, ANSWERS)


def answer_new_questions(spark: SparkSession, tables_dir: str, cuts: Sequence[str] = ("2024-07-01T00:00:00Z",)) -> DataFrame:
    """The stored answers after several runs of the recurring job: one over the
    questions asked before each moment of ``cuts``, then one over all. The chunk
    and vector tables are stored once, before the first run."""
    root, questions = fresh_dir(spark, "answers"), read_table(spark, tables_dir, "questions")
    chunks = staged_chunks(spark, tables_dir)
    vectors = run_embed_and_store(spark, chunks, os.path.join(root, "chunk_embeddings"))
    for moment in cuts:
        answer_new(questions.where(F.col("asked_at") < F.lit(moment).cast("timestamp")), chunks, vectors,
                   os.path.join(root, "answers"))
    return answer_new(questions, chunks, vectors, os.path.join(root, "answers"))


def answer_questions_fixed_vectors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """One answer per question, retrieved with the landed vectors. A question
    is compared only with chunk vectors of the model that encoded it."""
    return _answered_with_landed_vectors(spark, tables_dir, staged_chunks(spark, tables_dir), k)


def answer_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answer of ``answer_questions_fixed_vectors``, the retrieved chunk that
    backs it best and the share of the answer that it covers. Low values point to
    answers that the wiki does not back."""
    chunks = staged_chunks(spark, tables_dir)
    return AN.answer_support(_answered_with_landed_vectors(spark, tables_dir, chunks), chunks)


def _answered_with_landed_vectors(spark: SparkSession, tables_dir: str, chunks: DataFrame, k: int = 5) -> DataFrame:
    questions = read_table(spark, tables_dir, "questions")
    asked = V.usable_question_vectors(read_table(spark, tables_dir, "question_vectors"), keep_model=True)
    stored = V.usable_chunk_vectors(read_table(spark, tables_dir, "chunk_vectors"), keep_model=True)
    hits = staged(R.rank_top_k(R.score_blocks(asked, stored, k, qkey="question_id", ikey="chunk_id", scope="model"),
                               k, "question_id", "chunk_id"), "hits")
    found = staged(R.lookup_chunks(hits, chunks), "found_chunks")
    prompts = AN.fitted_prompts(questions, R.build_context(questions, found))
    ids = found.groupBy("question_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))), lambda x: x["chunk_id"]).alias("ids"))
    return (AN.generate_answers(prompts).join(ids, "question_id", "left")
            .select("question_id", F.coalesce("ids", F.array().cast("array<string>")).alias("chunk_ids"), "answer"))


def refresh_answers(questions: DataFrame, chunks: DataFrame, chunk_vectors: DataFrame, root: str, encoder=None,
                    generator_factory=AN.ExtractiveGenerator, k: int = 5) -> DataFrame:
    """Brings the answers stored under ``root`` up to date with the chunk table:
    question_id, context_mark, reused and answer, one row per question.

    Every question's context is formed anew. Where it is the one that the stored
    answer was given for, the answer is kept; only the others reach the
    generator. ``context_mark`` is the SHA-256 of the whole context. The table is
    replaced in one write. question_id must be unique.
    """
    spark, encoder = questions.sparkSession, encoder or E.HashedBagOfWords()
    stored = snapshots.read_latest(spark, root)
    if stored is None:
        stored = spark.createDataFrame([], "question_id bigint, context_mark string, answer string")
    asked = _usable(staged(E.embed_questions(questions, encoder), "question-vectors"), "question_id", encoder.dim)
    # Scores of equal meaning can differ in their last bits, which must not change a context.
    hits = R.rank_top_k(R.score_blocks(asked, _usable(chunk_vectors, "chunk_id", encoder.dim), k, qkey="question_id",
                                       ikey="chunk_id", decimals=9), k, "question_id", "chunk_id")
    contexts = staged(R.build_context(questions, R.lookup_chunks(hits, chunks))
                      .withColumn("context_mark", F.sha2("context", 256)), "contexts")
    keys = ["question_id", "context_mark"]
    kept = stored.select(*keys, "answer").join(contexts.select(*keys), keys, "left_semi").withColumn("reused", F.lit(True))
    changed = contexts.join(kept.select("question_id"), "question_id", "left_anti")
    prompts = AN.fitted_prompts(questions.join(changed.select("question_id"), "question_id", "left_semi"), changed)
    answered = (AN.generate_answers(prompts, generator_factory).join(changed.select(*keys), "question_id")
                .select(*keys, "answer", F.lit(False).alias("reused")))
    return snapshots.replace(kept.unionByName(answered), root, ["question_id"])


def refresh_stale_answers(spark: SparkSession, tables_dir: str, moment: str = "2024-10-01T00:00:00Z") -> DataFrame:
    """The answers to all questions asked before ``moment``: stored from the wiki
    as it then stood, then given again where the wiki has changed their context."""
    root, encoder = fresh_dir(spark, "answers"), E.HashedBagOfWords()
    questions = read_table(spark, tables_dir, "questions").where(F.col("asked_at") < F.lit(moment).cast("timestamp"))
    earlier = stage(M.fct_chunks(M.stg_pages(page_snapshot_as_of(spark, tables_dir, moment))), "earlier_chunks", ["chunk_id"])
    for chunks in (earlier, staged_chunks(spark, tables_dir)):
        vectors = staged(E.embed_chunks(chunks, encoder), "chunk-vectors")
        answers = refresh_answers(questions, chunks, vectors, root, encoder)
    return answers.select("question_id", "reused", "answer")
