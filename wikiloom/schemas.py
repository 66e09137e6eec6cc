"""Declared schemas of the landed tables and of the tables the jobs write."""

from pyspark.sql.types import (ArrayType, BooleanType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SPACES = _schema(("space_id", LongType()), ("space_key", StringType()),
                 ("space_name", StringType()), ("space_type", StringType()),
                 ("site", StringType()), ("created_at", TimestampType()))

CRAWL_LOG = _schema(("request_id", LongType()), ("crawl_id", LongType()),
                    ("space_key", StringType()), ("start_offset", LongType()),
                    ("page_limit", IntegerType()), ("attempt", IntegerType()),
                    ("http_status", IntegerType()), ("result_count", IntegerType()),
                    ("requested_at", TimestampType()))

PAGE_FEED = _schema(("item_id", LongType()), ("request_id", LongType()),
                    ("crawl_id", LongType()), ("space_key", StringType()),
                    ("position", IntegerType()), ("fetched_at", TimestampType()),
                    ("landed_at", TimestampType()), ("payload", StringType()))

CHUNK_VECTORS = _schema(("vector_id", LongType()), ("chunk_id", StringType()),
                        ("model", StringType()), ("dims", IntegerType()),
                        ("embedding", ArrayType(FloatType())),
                        ("embedded_at", TimestampType()))

QUESTIONS = _schema(("question_id", LongType()), ("asked_at", TimestampType()),
                    ("asker", StringType()), ("channel", StringType()),
                    ("space_key", StringType()), ("question", StringType()))

QUESTION_VECTORS = _schema(("question_id", LongType()), ("model", StringType()),
                           ("embedding", ArrayType(FloatType())),
                           ("embedded_at", TimestampType()))

DOCUMENTS = _schema(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
                    ("source", StringType()), ("n_chars", LongType()))

EMBEDDINGS = _schema(("vec_id", LongType()), ("embedding", ArrayType(FloatType())),
                     ("label", IntegerType()))

PAGES_HTML = _schema(("page_id", LongType()), ("url", StringType()), ("html", StringType()))

CONVERSATIONS = _schema(("conv_id", LongType()), ("turn", LongType()),
                        ("role", StringType()), ("text", StringType()))

ANCESTOR = StructType([StructField("id", StringType(), True),
                       StructField("title", StringType(), True)])

# The raw pages table, keyed by id.
PAGE_RECORD = _schema(("id", StringType()), ("title", StringType()),
                      ("content", StringType()), ("content_html", StringType()),
                      ("ancestors", ArrayType(ANCESTOR)), ("parent_id", StringType()),
                      ("space_key", StringType()), ("space_name", StringType()),
                      ("labels", ArrayType(StringType())), ("version", LongType()),
                      ("created", StringType()), ("updated", StringType()))

# The raw hierarchy table, keyed by (page_id, ancestor_id).
HIERARCHY = _schema(("page_id", StringType()), ("ancestor_id", StringType()),
                    ("level", LongType()))

# The stored vector table, keyed by chunk_id.
VECTOR_TABLE = _schema(("chunk_id", StringType()), ("embedding", ArrayType(FloatType())))

QUARANTINE = _schema(("item_id", LongType()), ("crawl_id", LongType()),
                     ("reason", StringType()))

TABLES = {
    "spaces": SPACES, "crawl_log": CRAWL_LOG, "page_feed": PAGE_FEED,
    "chunk_vectors": CHUNK_VECTORS, "questions": QUESTIONS,
    "question_vectors": QUESTION_VECTORS, "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS, "pages": PAGES_HTML, "conversations": CONVERSATIONS,
}

BOOL = BooleanType()
