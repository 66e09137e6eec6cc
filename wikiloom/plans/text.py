"""Markup-to-text jobs over the raw web pages table (``pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom.functions import text as T
from wikiloom.sources.tables import read_table, spread


def _html(spark, d):
    return spread(read_table(spark, d, "pages").select("page_id", "html"))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _html(spark, tables_dir).select("page_id", T.strip_markup("html").alias("text"))


def decode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _html(spark, tables_dir).select("page_id", T.decode_entities("html").alias("text"))


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _html(spark, tables_dir).select("page_id", T.normalize_whitespace("html").alias("text"))


def storage_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_html(spark, tables_dir)
            .select("page_id", T.storage_to_text(F.col("html")).alias("text")))
