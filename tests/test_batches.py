"""How much text moves between Spark and Python at a time."""

import pandas as pd
from pyspark.sql import functions as F
from wikiloom.sources.tables import BATCH_BYTES, read_table


def test_batches_of_long_texts_are_small(spark, scratch):
    spark.range(2000, numPartitions=1).select(F.col("id").alias("page_id"), F.expr("repeat('x', 20000)").alias("html")) \
        .write.parquet(f"{scratch}/pages.parquet")
    sizes = read_table(spark, scratch, "pages").select("html").coalesce(1).mapInPandas(
        lambda batches: (pd.DataFrame({"n": [int(b["html"].str.len().sum())]}) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) == 2000 * 20000
    assert max(r.n for r in sizes) <= 1.1 * BATCH_BYTES
