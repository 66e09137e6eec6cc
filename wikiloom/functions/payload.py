"""Column functions over landed REST items: find the page, read its fields.

An item is JSON text. It is parsed once into a VARIANT, so that every later
field lookup is a binary navigation on the JVM instead of a second parse.
The key order of the top level, which a VARIANT does not keep, is read with
``json_object_keys`` only for the few items that need the fallback scan
(wrapped items, with a handful of top-level keys).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikiloom.functions.text import storage_to_text

# Keys under which the REST layer may wrap a page, in the order they are tried.
WRAPPER_KEYS = ("data", "item", "record", "value", "payload", "page", "result")

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vget(v: Column, path: str) -> Column:
    """The VARIANT at ``path``: SQL null when a key on the path is absent (or
    the value is not an object), a VARIANT null when the JSON value is null."""
    return F.try_variant_get(v, path, "variant")


def truthy(x: Column) -> Column:
    """JSON truthiness of a VARIANT: false for absent, null, false, 0 and ''."""
    kind = F.schema_of_variant(x)
    return (F.when(x.isNull() | F.is_variant_null(x), F.lit(False))
            .when(kind == "STRING", F.try_variant_get(x, "$", "string") != "")
            .when(kind == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
            .when(kind.rlike(_NUMERIC), F.try_variant_get(x, "$", "double") != 0)
            .otherwise(F.lit(True)))


def has_id(v: Column) -> Column:
    """True when ``v`` is an object whose ``id`` is present and non-empty."""
    return truthy(vget(v, "$.id"))


# Closes the list that a payload is parsed in. No payload can know it in advance.
_END = uuid.uuid4().hex


def parse(payload) -> Column:
    """Payload text to VARIANT; null when the text is not one valid JSON value.

    Spark's parser stops at the end of the first value. The text is therefore
    parsed as the first of exactly two elements of a list, of which the second
    is a random text: what a payload adds behind its value would be an element
    too many.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(f',"{_END}"]'))),
                             "$", "array<variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == _END)
    return F.when(whole, F.get(pair, 0))


def unwrap_page(payload, parsed: Column | None = None) -> Column:
    """The page object inside one landed item, as a VARIANT, or null.

    The item itself when it is an object with an ``id`` key (whatever its
    value); else the first wrapper key in ``WRAPPER_KEYS`` that holds an
    object with a non-empty id; else, scanning the top-level values in
    document order, the first such object or the first such element of a
    list. Items that are not objects hold no page. ``parsed`` may pass the
    payload's VARIANT when the caller has parsed it already.
    """
    text = _col(payload)
    v = parse(text) if parsed is None else parsed
    wrapped = F.coalesce(*[
        F.when(has_id(vget(v, f"$.{k}")), vget(v, f"$.{k}")) for k in WRAPPER_KEYS])
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    in_order = F.transform(F.json_object_keys(text),
                           lambda k: F.try_element_at(fields, k))
    hits = F.transform(in_order, lambda x: F.when(has_id(x), x).otherwise(
        F.get(F.filter(F.try_variant_get(x, "$", "array<variant>"), has_id), 0)))
    scanned = F.get(F.filter(hits, lambda x: x.isNotNull()), 0)
    return (F.when(vget(v, "$.id").isNotNull(), v)
            .otherwise(F.coalesce(wrapped, scanned)))


def page_id(page: Column) -> Column:
    """The page's id as text (null when absent or JSON null)."""
    return F.try_variant_get(page, "$.id", "string")


def has_title_key(page: Column) -> Column:
    return vget(page, "$.title").isNotNull()


def _text_or(page: Column, path: str, default: str) -> Column:
    """String at ``path``; ``default`` when a key on the path is absent or a
    container on it is null; null when the leaf itself is JSON null."""
    x = vget(page, path)
    return F.when(x.isNull(), F.lit(default)).otherwise(
        F.try_variant_get(x, "$", "string"))


def raw_ancestors(page: Column) -> Column:
    """The raw ``ancestors`` list (any element types), or null."""
    return F.try_variant_get(page, "$.ancestors", "array<variant>")


def kept_ancestors(page: Column) -> Column:
    """Ancestors that are objects with a non-empty id and title, in order."""
    kept = F.filter(F.coalesce(raw_ancestors(page), F.array().cast("array<variant>")),
                    lambda e: has_id(e) & truthy(vget(e, "$.title")))
    return F.transform(kept, lambda e: F.struct(
        F.try_variant_get(e, "$.id", "string").alias("id"),
        F.try_variant_get(e, "$.title", "string").alias("title")))


def labels(page: Column) -> Column:
    """Names of label entries that are objects with a non-empty name."""
    results = F.coalesce(
        F.try_variant_get(page, "$.metadata.labels.results", "array<variant>"),
        F.array().cast("array<variant>"))
    named = F.filter(results, lambda e: truthy(vget(e, "$.name")))
    return F.transform(named, lambda e: F.try_variant_get(e, "$.name", "string"))


def version_number(page: Column) -> Column:
    x = vget(page, "$.version.number")
    return F.when(x.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.try_variant_get(x, "$", "bigint"))


def record_columns(page: Column, space_key: Column, with_content: bool = True) -> list[Column]:
    """The page record's columns, with the defaults the ingest applies to
    absent fields. ``content`` is left out when ``with_content`` is false, so
    that the costly cleaning can run after records are deduplicated."""
    ancestors = kept_ancestors(page)
    html = _text_or(page, "$.body.storage.value", "")
    when = _text_or(page, "$.version.when", "")
    cols = [
        page_id(page).alias("id"),
        F.try_variant_get(page, "$.title", "string").alias("title"),
    ]
    if with_content:
        cols.append(storage_to_text(html).alias("content"))
    cols += [
        html.alias("content_html"),
        ancestors.alias("ancestors"),
        F.try_element_at(ancestors, F.lit(-1)).getField("id").alias("parent_id"),
        space_key.alias("space_key"),
        _text_or(page, "$.space.name", "").alias("space_name"),
        labels(page).alias("labels"),
        version_number(page).alias("version"),
        when.alias("created"),
        when.alias("updated"),
    ]
    return cols


RECORD_COLUMNS = ["id", "title", "content", "content_html", "ancestors", "parent_id",
                  "space_key", "space_name", "labels", "version", "created", "updated"]


def edge_structs(page: Column) -> Column:
    """Ancestor edges stated by a page: one struct (ancestor_id, level) per
    raw list element that is an object with a non-empty id, where level is
    the element's 1-based position in the raw list (so levels may skip)."""
    raw = F.coalesce(raw_ancestors(page), F.array().cast("array<variant>"))
    numbered = F.transform(raw, lambda e, i: F.struct(
        F.when(has_id(e), F.try_variant_get(e, "$.id", "string")).alias("ancestor_id"),
        (i + 1).cast("bigint").alias("level")))
    return F.filter(numbered, lambda s: s.getField("ancestor_id").isNotNull())
