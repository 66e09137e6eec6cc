"""The operators over whole tables of a folder, with compact results.

Each function takes a SparkSession and a folder that holds the tables as
<name>.parquet, and returns one row per decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiloom.llm import (containment, kdtree, language, licenses, mixing, periodic, resampling, simhash, site_tree,
                          token_files, toxicity, url_rules)
from wikiloom.session import fresh_dir
from wikiloom.sources.tables import table_path

URL_RULES = (
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is toxic and the decision."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~is_held_out()))
    scored = toxicity.with_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.CUTOFF).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the text of its article."""
    texts = site_tree.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix with weighted sources takes."""
    return mixing.mix(_table(spark, folder, "documents"), keep=["doc_id"]).select("doc_id", "mix.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return containment.find_contained(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences that it names and where."""
    found = licenses.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    places = F.col("licenses.places")
    base = F.filter(places, lambda p: p["is_phrase"])

    def joined(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        joined(base).alias("base_labels"), joined(places).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(places, lambda p: p["match"])), F.lit(0.0)))
        .alias("score"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product."""
    return kdtree.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the smallest doc_id of its near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where its tokens stand in the token files, and their
    checksum, as read back from the files."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language as learnt from four fifths of all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.with_language(docs.select("doc_id", "text"), language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much it resembles the benchmark's texts, and its place
    in a draw of a quarter of all documents by that."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "draw.*")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document, the number of its periodic runs, the longest of them, and
    checksums of all runs and of the text without the repeats."""
    found = periodic.find_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    runs, longest = F.col("runs"), F.col("longest")
    lines = F.transform(runs, lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    # The greatest length, then the smallest start and period.
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("longest", best).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
        longest["length"].alias("length"), (-longest["period"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
