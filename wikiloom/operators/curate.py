"""Curated tables over the raw pages: staging, documents, chunks, summaries
and the data tests that guard them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiloom.functions.text import words

CHUNK_WORDS = 200
CHUNK_OVERLAP = 40

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or
# an hour:minute offset.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(c: Column) -> Column:
    """An ISO-8601 instant string as a UTC timestamp; null when empty or not
    of that form (no session time zone is assumed)."""
    return F.when(c.rlike(_INSTANT), F.try_to_timestamp(c))


def _staging() -> list[Column]:
    return [
        F.col("id").alias("page_id"),
        F.nullif("title", F.lit("")).alias("title"),
        F.nullif("content", F.lit("")).alias("content"),
        "space_key",
        F.nullif("space_name", F.lit("")).alias("space_name"),
        "parent_id", "labels", "version",
        parse_instant(F.col("updated")).alias("updated_at")]


def stg_pages(pages: DataFrame) -> DataFrame:
    """Staging view of the raw pages table: page_id for id, empty strings as
    null in free-text columns, and the update time parsed."""
    return pages.select(*_staging())


def dim_documents(pages: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """One document per stored page: text, space, labels, breadcrumb of
    ancestor titles (root first), depth (stored edges) and word count."""
    docs = pages.select(*_staging(), F.transform("ancestors", lambda a: a.getField("title")).alias("breadcrumb"))
    depth = hierarchy.groupBy("page_id").agg(F.count(F.lit(1)).alias("depth"))
    return (docs.join(depth, "page_id", "left")
            .select("page_id", "title", "content", "space_key", "labels", "parent_id",
                    "updated_at", "breadcrumb",
                    F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"),
                    F.size(words("content")).cast("bigint").alias("n_words")))


def chunk_texts(word_array: Column, size: int = CHUNK_WORDS,
                overlap: int = CHUNK_OVERLAP) -> Column:
    """Overlapping word windows over an array of words, as chunk texts.

    Window i starts at word (size - overlap) * i, for every start up to
    max(n - overlap - 1, 0), and holds up to ``size`` words joined by single
    spaces; together the windows cover every word, in order. ``word_array``
    must be a column reference: an expression would be evaluated again
    inside the lambda for every window.
    """
    n = F.size(word_array)
    starts = F.sequence(F.lit(0), F.greatest(n - overlap - 1, F.lit(0)), F.lit(size - overlap))
    chunks = F.transform(starts, lambda s: F.array_join(F.slice(word_array, s + 1, size), " "))
    return F.when(n > 0, chunks).otherwise(F.array().cast("array<string>"))


def chunk_keys(documents: DataFrame, *keep: str) -> DataFrame:
    """(chunk_id, page_id) of the chunk table, with the documents' columns in
    ``keep``. They follow from the number of words; no text is read."""
    last = F.floor(F.greatest(F.col("n_words") - CHUNK_OVERLAP - 1, F.lit(0)) / (CHUNK_WORDS - CHUNK_OVERLAP))
    return (documents.where("n_words > 0")
            .select("page_id", *keep, F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("_i"))
            .select(F.concat("page_id", F.lit(":"), F.col("_i").cast("string")).alias("chunk_id"), "page_id", *keep))


def _chunk(df: DataFrame, key: str, title: Column, text: Column, key_type: str) -> DataFrame:
    with_words = df.select(F.col(key), title.alias("title"), words(text).alias("_w"))
    exploded = with_words.select(
        F.col(key), "title",
        F.posexplode(chunk_texts(F.col("_w"))).alias("chunk_index", "chunk_text"))
    return exploded.select(
        F.concat(F.col(key).cast("string"), F.lit(":"), F.col("chunk_index").cast("string"))
        .alias("chunk_id"),
        F.col(key).cast(key_type).alias(key), F.col("chunk_index").cast("int"),
        "title", "chunk_text")


def fct_chunks(documents: DataFrame) -> DataFrame:
    """Chunk table over the documents table: 200-word windows, 40 words of
    overlap, id '<page_id>:<index>'."""
    return _chunk(documents, "page_id", F.coalesce("title", F.lit("")), F.col("content"), "string")


def chunk_documents(documents: DataFrame) -> DataFrame:
    """Chunks of the shared documents table, titled '<source>/<doc_id>'."""
    title = F.concat(F.coalesce("source", F.lit("")), F.lit("/"), F.col("doc_id").cast("string"))
    return _chunk(documents, "doc_id", title, F.col("text"), "bigint")


def data_checks(pages: DataFrame, hierarchy: DataFrame, documents: DataFrame,
                chunks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Data tests over the curated tables, one row per check with the number
    of violating rows (0 when clean). Each count is a distributed
    aggregation or anti-join; the eight one-row results are unioned."""
    ids = pages.select("id").distinct()

    def missing(df: DataFrame, col: str, keys: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).join(
            keys.withColumnRenamed(key, col), col, "left_anti")

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check"), "violations")

    checks = [
        pages.agg((F.count(F.lit(1)) - F.count_distinct("id")).alias("violations"))
        .select(F.lit("pages_id_unique").alias("check"), "violations"),
        count_of("pages_title_not_null", pages.where(F.col("title").isNull())),
        count_of("parent_exists", missing(pages, "parent_id", ids, "id")),
        count_of("hierarchy_page_exists", missing(hierarchy, "page_id", ids, "id")),
        count_of("hierarchy_ancestor_exists", missing(hierarchy, "ancestor_id", ids, "id")),
        chunks.agg((F.count(F.lit(1)) - F.count_distinct("chunk_id")).alias("violations"))
        .select(F.lit("chunks_id_unique").alias("check"), "violations"),
        count_of("chunks_page_exists",
                 missing(chunks, "page_id", documents.select("page_id").distinct(), "page_id")),
        count_of("vectors_chunk_exists",
                 missing(vectors, "chunk_id", chunks.select("chunk_id").distinct(), "chunk_id")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("violations").cast("bigint"))


def space_summary(spaces: DataFrame, documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per space: pages, words and chunks held, and the latest update."""
    per_doc_chunks = chunks.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    docs = documents.join(per_doc_chunks, "page_id", "left")
    per_space = docs.groupBy("space_key").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_words").alias("words"),
        F.sum(F.coalesce("n_chunks", F.lit(0))).alias("chunks"),
        F.max("updated_at").alias("last_updated"))
    return (spaces.select("space_key", "space_name").join(per_space, "space_key", "left")
            .select("space_key", "space_name",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    F.coalesce("chunks", F.lit(0)).cast("bigint").alias("chunks"),
                    "last_updated"))


def label_counts(pages: DataFrame) -> DataFrame:
    """Per space and label (compared exactly), the pages carrying it."""
    return (pages.select("id", "space_key", F.explode("labels").alias("label"))
            .groupBy("space_key", "label").agg(F.count_distinct("id").alias("pages")))


def duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Groups of chunks with exactly the same text. Rows are grouped by a
    SHA-256 digest of the text and its length, so the shuffle carries
    fixed-size keys rather than the texts themselves."""
    keyed = chunks.select("chunk_id", F.sha2(F.col("chunk_text"), 256).alias("_h"),
                          F.length("chunk_text").alias("_n"))
    return (keyed.where(F.col("_h").isNotNull()).groupBy("_h", "_n").agg(
        F.min("chunk_id").alias("first_chunk_id"),
        F.count(F.lit(1)).alias("n_chunks"),
        F.array_sort(F.collect_list("chunk_id")).alias("chunk_ids"))
        .where("n_chunks >= 2").select("first_chunk_id", "n_chunks", "chunk_ids"))


def label_case_variants(pages: DataFrame) -> DataFrame:
    """Per space, labels that are equal once lower-cased but spelled in more
    than one way ('Runbook', 'runbook'): the spellings, sorted, and the pages
    carrying any of them."""
    rows = pages.select("id", "space_key", F.explode("labels").alias("label"))
    return (rows.groupBy("space_key", F.lower("label").alias("folded_label")).agg(
        F.array_sort(F.collect_set("label")).alias("variants"),
        F.count_distinct("id").alias("pages"))
        .where(F.size("variants") >= 2))
