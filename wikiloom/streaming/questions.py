"""Streaming prompt building for arriving questions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.operators import answer as AN
from wikiloom.operators import retrieve as R
from wikiloom.operators import vectors as V
from wikiloom.sources import snapshots
from wikiloom.streaming.batches import read_log, run_available, write_batch
from wikiloom.streaming.feed import read_stream


def start_question_prompts(questions: DataFrame, question_vectors: DataFrame,
                           chunk_vectors: DataFrame, chunks: DataFrame,
                           out_root: str, checkpoint: str, k: int = 5):
    """For each micro-batch of arriving questions, retrieve against the
    vector and chunk tables as they stand and log one prompt per question.
    A question without a usable vector gets a prompt with empty context."""
    usable_q = V.usable_question_vectors(question_vectors)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["question_id"]).persist()
        qv = usable_q.join(batch.select("question_id"), "question_id", "left_semi")
        hits = R.top_k_per_question(qv, chunk_vectors, k)
        context = R.build_context(batch, R.lookup_chunks(hits, chunks))
        write_batch(AN.question_prompts(batch, context), out_root, batch_id)
        batch.unpersist()

    return (questions.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_prompts(spark: SparkSession, out_root: str) -> DataFrame:
    log = read_log(spark, out_root, "question_id bigint, prompt string")
    w = Window.partitionBy("question_id").orderBy(F.col("batch").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("question_id", "prompt"))


def stream_question_prompts(spark: SparkSession, tables_dir: str,
                            work: str | None = None) -> DataFrame:
    from wikiloom.plans.curate import chunks_frame
    from wikiloom.session import fresh_dir
    from wikiloom.sources.tables import read_table
    work = work or fresh_dir(spark, "question-prompts")
    chunks = snapshots.replace(chunks_frame(spark, tables_dir).select("chunk_id", "title", "chunk_text"),
                               os.path.join(work, "chunks"), ["chunk_id"])
    vectors = snapshots.replace(
        V.usable_chunk_vectors(read_table(spark, tables_dir, "chunk_vectors")),
        os.path.join(work, "vectors"), ["chunk_id"])
    out = os.path.join(work, "prompts")
    run_available(start_question_prompts(
        read_stream(spark, tables_dir, "questions"), read_table(spark, tables_dir, "question_vectors"),
        vectors, chunks, out, os.path.join(work, "_checkpoint")))
    return read_prompts(spark, out)
