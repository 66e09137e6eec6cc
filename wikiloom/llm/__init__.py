"""Preparation of language-model training data as Spark jobs.

Each module holds one operator with a general DataFrame interface; the
functions in :mod:`wikiloom.llm.queries` apply them to whole tables of a
folder and return compact results.
"""
