"""Prepares a training corpus from the documents table, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on; ``run`` writes each stage's result as Parquet and reads it
again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom.llm import containment, mixing, simhash, token_files, toxicity
from wikiloom.session import fresh_dir, staged
from wikiloom.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = toxicity.with_scores(docs, model, "_toxic")
    return scored.where(F.col("_toxic") < toxicity.CUTOFF).drop("_toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = staged(containment.find_contained(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources in their target shares: documents repeat with their source, and
    the last one that fits is cut to the words left."""
    return mixing.take_mix(mixing.mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the corpus; per document its place in them and the
    checksum of its ids, read back from the files."""
    path = fresh_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
