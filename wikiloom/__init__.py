"""wikiloom: a Spark-native knowledge-base engine for crawled wiki pages.

It lands paged REST crawl items, turns them into page records and an ancestor
hierarchy with keyed merges, cleans storage markup into text, builds documents
and overlapping word chunks, embeds them with a pluggable encoder, and answers
whole tables of questions by exact (or approximate) cosine retrieval, context
assembly and batch generation. Every step is a DataFrame plan.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that Python workers run
    its UDFs without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
