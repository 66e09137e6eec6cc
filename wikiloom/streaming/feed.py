"""Streaming jobs over the landed crawl feed.

The feed is read as a file stream of the landed rows (any arrival batching);
on a cluster the same functions take a stream from any source with the
feed's schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom import schemas
from wikiloom.operators import crawls as C
from wikiloom.operators import pages as PG
from wikiloom.sources import snapshots
from wikiloom.sources.tables import keep_repeated_keys, table_path
from wikiloom.streaming.batches import read_log, run_available, write_batch

def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream: ``name.parquet`` in ``folder``, one
    file or a folder of files, or else the files below ``name``, on any
    storage that Spark reads."""
    if name == "page_feed":
        keep_repeated_keys(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, name)
    fs, where = snapshots.filesystem(spark, path)
    if not fs.exists(where):
        return reader.parquet(os.path.join(folder, name))
    if fs.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    # A stream reads folders, so a single file is picked from its own.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def day_of(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def start_feed_counts(feed: DataFrame, out_root: str, checkpoint: str):
    """Logs each item's space and UTC day of fetching as it lands, once per
    micro-batch. Repeats across batches are removed when the log is read, so
    a row counts however late it lands."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("item_id", "space_key", day_of(F.col("fetched_at")).alias("day")).distinct(),
                    out_root, batch_id)

    return (feed.writeStream.foreachBatch(each).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_feed_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Distinct items landed per space and UTC day of fetching."""
    log = read_log(spark, out_root, "item_id bigint, space_key string, day date")
    return (log.select("item_id", "space_key", "day").distinct().groupBy("space_key", "day")
            .agg(F.count("item_id").cast("bigint").alias("items")))


def stream_feed_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    from wikiloom.session import fresh_dir
    work = work or fresh_dir(spark, "feed-counts")
    out = os.path.join(work, "counts")
    run_available(start_feed_counts(read_stream(spark, tables_dir, "page_feed"), out,
                                    os.path.join(work, "_checkpoint")))
    return read_feed_counts(spark, out)


RECORD_LOG = ("item_id bigint, crawl_id bigint, fetched_at timestamp, id string, title string, "
              "content_html string, ancestors array<struct<id:string,title:string>>, "
              "parent_id string, space_key string, space_name string, labels array<string>, "
              "version bigint, created string, updated string, "
              "edges array<struct<ancestor_id:string,level:bigint>>")
REJECT_LOG = "item_id bigint, crawl_id bigint, reason string"


def start_ingest(feed: DataFrame, work: str, checkpoint: str):
    """Parse every arriving item once into a candidate page record (or a
    rejection) and append it to the record log. Which crawls are complete
    and in what order they apply is decided when the tables are derived, so
    rows may land days late, after later crawls, in any batches."""
    records_root = os.path.join(work, "records")
    rejects_root = os.path.join(work, "rejects")

    def each(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch is parsed once and held while both outputs are written.
        parsed = PG.records_and_rejects(
            batch.dropDuplicates(["item_id"])
            .withColumn("started_at", F.lit(None).cast("timestamp"))).persist()
        write_batch(parsed.where(F.col("reason").isNull()).drop("started_at", "reason"),
                    records_root, batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull())
                    .select("item_id", "crawl_id", "reason"), rejects_root, batch_id)
        parsed.unpersist()

    return (feed.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def derive_tables(spark: SparkSession, work: str, crawl_log: DataFrame) -> dict[str, DataFrame]:
    """Pages, hierarchy and quarantine tables from the record log, applying
    complete crawls (as the crawl log now stands) in crawl order; equal to
    the batch ingest over the same rows."""
    records = read_log(spark, os.path.join(work, "records"), RECORD_LOG).drop("batch")
    crawls = C.complete_crawls(crawl_log)
    chosen = PG.chosen_per_crawl(PG.crawl_items(records, crawls))
    rejects = (read_log(spark, os.path.join(work, "rejects"), REJECT_LOG).drop("batch")
               .join(crawls.select("crawl_id"), "crawl_id", "left_semi")
               .dropDuplicates(["item_id"]).select("item_id", "crawl_id", "reason"))
    return {"pages": PG.as_page_table(PG.apply_crawls(chosen)),
            "hierarchy": PG.merge_edges(chosen), "quarantine": rejects}


def stream_ingest_pages(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    from wikiloom.session import fresh_dir
    from wikiloom.sources.tables import read_table
    work = work or fresh_dir(spark, "stream-ingest")
    run_available(start_ingest(read_stream(spark, tables_dir, "page_feed"), work,
                               os.path.join(work, "_checkpoint")))
    tables = derive_tables(spark, work, read_table(spark, tables_dir, "crawl_log"))
    snapshots.replace(tables["hierarchy"], os.path.join(work, "hierarchy"), ["page_id", "ancestor_id"])
    return snapshots.replace(tables["pages"], os.path.join(work, "pages"), ["id"])
