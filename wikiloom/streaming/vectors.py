"""Streaming upkeep of the current vector per chunk."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.streaming.batches import read_log, run_available, write_batch
from wikiloom.streaming.feed import read_stream

CURRENT = ("chunk_id string, vector_id bigint, model string, dims int, "
           "embedding array<float>, embedded_at timestamp")


def start_vector_upsert(vectors: DataFrame, out_root: str, checkpoint: str):
    """Keep, in the streaming state store, the row with the latest
    embedded_at (then larger vector_id) per chunk id; each micro-batch logs
    the chunks whose current row changed. A row that arrives after a
    later-dated row of its chunk loses the comparison and changes nothing,
    whatever the arrival order."""
    order = F.struct("embedded_at", "vector_id")
    current = vectors.groupBy("chunk_id").agg(
        F.max_by(F.struct("vector_id", "model", "dims", "embedding", "embedded_at"), order)
        .alias("row"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("chunk_id", "row.*"), out_root, batch_id)

    return (current.writeStream.foreachBatch(each).outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_current_vectors(spark: SparkSession, out_root: str) -> DataFrame:
    """The current row per chunk: its entry in the latest batch that changed it."""
    log = read_log(spark, out_root, CURRENT)
    w = Window.partitionBy("chunk_id").orderBy(F.col("batch").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("chunk_id", "vector_id", "model", "dims", "embedding", "embedded_at"))


def stream_vector_upsert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    from wikiloom.session import fresh_dir
    work = work or fresh_dir(spark, "vector-upsert")
    out = os.path.join(work, "current")
    run_available(start_vector_upsert(read_stream(spark, tables_dir, "chunk_vectors"), out,
                                      os.path.join(work, "_checkpoint")))
    return read_current_vectors(spark, out)
