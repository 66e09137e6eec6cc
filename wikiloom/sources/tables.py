"""Reading the landed tables of a tables folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wikiloom.schemas import TABLES

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def keep_repeated_keys(spark: SparkSession) -> None:
    """Lets the session parse JSON objects that repeat a key; the last value
    counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def limit_batches(spark: SparkSession) -> None:
    """Keeps each batch of rows that moves between Spark and Python to a few
    megabytes, however long the texts are. A lower limit stays."""
    now = spark.conf.get(_BATCH_BYTES).rstrip("b")
    if now.isdigit() and int(now) > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES, str(BATCH_BYTES))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema (so a drifting file
    schema fails loudly instead of silently changing types)."""
    limit_batches(spark)
    if name == "page_feed":
        keep_repeated_keys(spark)
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrived in fewer partitions than the cluster
    has cores (a file with one large row group reads as one task), so that
    heavy per-row work runs on every core. Scans of many files already have
    enough partitions and pass through unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
