"""Merkle fixity audit of WARC archives kept in several copies.

Every record of a file is hashed, with the offset at which it stands. Records
in the same range of offsets form a node, nodes in the same larger range the
next, up to one root per file. Equal roots prove a file's copies equal. For
the others only branches whose hashes differ are followed down, which leads to
the damaged records while all others stay unread.

Ranges are aligned to offsets, so damage that keeps a record's length changes
its own branch only. A lost or shortened record moves all that follow it in the
file. So the records of differing branches are aligned by digest and order, and
those that have only moved are not reported.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A leaf range spans 2^LEAF_BITS bytes, each level above 2^FAN_BITS times as many.
LEAF_BITS = 16
FAN_BITS = 4
LEVELS = 6
_HEAD = re.compile(rb"WARC/\d\.\d\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.I)
_GZIP = b"\x1f\x8b\x08"
_CHUNK = 1 << 16

RECORDS = "path string, offset long, length long, digest binary"


def _next_member(content: bytes, at: int) -> int:
    """Where the next gzip member that holds a WARC record starts, or the end."""
    while (at := content.find(_GZIP, at)) >= 0:
        try:
            if zlib.decompressobj(31).decompress(content[at:at + _CHUNK], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return len(content)


def _members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, record) of each gzip member. What can't be
    decompressed is a record as it stands, up to the next readable member."""
    at, size = 0, len(content)
    while at < size:
        member, parts, end = zlib.decompressobj(31), [], at
        try:
            while end < size and not member.eof:
                parts.append(member.decompress(content[end:end + _CHUNK]))
                end = min(size, end + _CHUNK)
            end -= len(member.unused_data)
            record = b"".join(parts)
        except zlib.error:
            end = _next_member(content, at + 1)
            record = content[at:end]
        yield at, end - at, record
        at = end


def _is_gzipped(content: bytes) -> bool:
    if content[:2] == _GZIP[:2] or _HEAD.match(content):
        return content[:2] == _GZIP[:2]
    # The first record's head is damaged; the next one tells.
    plain = _HEAD.search(content)
    return _next_member(content, 0) < (plain.start() if plain else len(content))


def split_records(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, record) of a WARC file's records, plain or gzipped by
    record. A record ends where its Content-Length says; if no record starts
    there, at the next one or the file's end. Bytes before the first record
    are a record too, so that every byte is covered."""
    if _is_gzipped(content):
        yield from _members(content)
        return
    at, size = 0, len(content)
    while at < size:
        end = size
        head_end = content.find(b"\r\n\r\n", at)
        length = _LENGTH.search(content, at, head_end) if head_end >= 0 and _HEAD.match(content, at) else None
        if length:
            end = head_end + 4 + int(length[1]) + 4
        if not length or end != size and not _HEAD.match(content, end):
            next_ = _HEAD.search(content, at + 1)
            end = next_.start() if next_ else size
        yield at, end - at, content[at:end]
        at = end


def hash_records(files: DataFrame) -> DataFrame:
    """(path, offset, length, digest) of every record of WARC files, given as
    the columns path and content of Spark's ``binaryFile`` source. Null and
    empty files have no records."""
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame([(path, at, n, hashlib.sha256(r).digest())
                                    for at, n, r in split_records(bytes(content or b""))],
                                   columns=["path", "offset", "length", "digest"])

    return files.select("path", "content").mapInPandas(records, RECORDS)


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Nodes of the next level: at most 2^bits children each, or the records
    of one leaf range."""
    child = F.struct("place", "digest")
    return (nodes.groupBy("path", F.shiftright("place", bits).alias("up"))
            .agg(F.array_sort(F.collect_list(child)).alias("c"))
            .select("path", F.col("up").alias("place"), F.unhex(F.sha2(F.array_join(F.transform(
                "c", lambda x: F.concat_ws(" ", x["place"].cast("string"), F.hex(x["digest"]))), ","), 256))
                .alias("digest")))


def merkle_tree(records: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The levels of every file's tree, records first and roots last. Each
    level holds path, place and digest."""
    leaf = F.unhex(F.sha2(F.concat_ws(" ", F.col("length").cast("string"), F.hex("digest")), 256))
    tree = [records.select("path", F.col("offset").alias("place"), leaf.alias("digest"))]
    for bits in [LEAF_BITS, *[FAN_BITS] * (levels - 1), 62]:
        tree.append(_parents(tree[-1], bits).checkpoint())
    return tree


def align(ours: list, theirs: list) -> Iterator[tuple[int | None, int | None]]:
    """Where two sequences differ: (place in ours, place in theirs), with None
    on the side that lacks the item. Items that have only moved up or down
    because others were lost or added are equal."""
    places: tuple[dict, dict] = {}, {}
    for side, items in zip(places, (ours, theirs)):
        for i, item in enumerate(items):
            side.setdefault(item, []).append(i)

    def ahead(side: dict, item: object, at: int) -> float:
        """How far ahead of ``at`` the item stands."""
        found = side.get(item, ())
        k = bisect_left(found, at)
        return found[k] - at if k < len(found) else math.inf

    i = j = 0
    while i < len(ours) and j < len(theirs):
        if ours[i] == theirs[j]:
            i, j = i + 1, j + 1
            continue
        lost, new = ahead(places[0], theirs[j], i), ahead(places[1], ours[i], j)
        if lost == new == math.inf:
            yield i, j
            i, j = i + 1, j + 1
        elif lost <= new:
            yield i, None
            i += 1
        else:
            yield None, j
            j += 1
    yield from ((k, None) for k in range(i, len(ours)))
    yield from ((None, k) for k in range(j, len(theirs)))


def _differences(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
    """The rows of :func:`audit` for one file."""
    a, b = (sorted(zip(side["offset"], side["length"], side["digest"], side["path"])) for side in (ours, theirs))
    rows = []
    for i, j in align([r[1:3] for r in a], [r[1:3] for r in b]):
        offset, length, _, path = b[j] if i is None else a[i]
        rows.append((path, offset, length, "added" if i is None else "missing" if j is None else "damaged"))
    return pd.DataFrame(rows, columns=["path", "offset", "length", "status"])


def audit(ours: DataFrame, theirs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Where two copies of an archive differ: (path, offset, length, status),
    one row per record that differs. ``status`` is ``damaged`` if both copies
    have a record at that place in the file's order, ``missing`` if only ours
    has and ``added`` if only theirs has; ``offset`` and ``length`` are our
    record's, for added ones theirs.

    Both sides are record tables as :func:`hash_records` returns them, with
    one row per path and offset. Equal copies give no rows, as do two empty
    tables; a file that one side lacks is reported record by record.
    """
    ours, theirs = ours.checkpoint(), theirs.checkpoint()
    a, b = merkle_tree(ours, levels), merkle_tree(theirs, levels)
    bits = [LEAF_BITS, *[FAN_BITS] * (levels - 1), 62]
    differing = None
    for level in range(levels + 1, 0, -1):
        x, y = a[level], b[level].withColumnRenamed("digest", "other")
        if differing is not None:
            up = F.shiftright("place", bits[level]).alias("up")
            x, y = (side.withColumn("up", up).join(differing, ["path", "up"], "left_semi").drop("up")
                    for side in (x, y))
        differing = (x.join(y, ["path", "place"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
                     .select("path", F.col("place").alias("up")).checkpoint())
    up = F.shiftright("offset", bits[0]).alias("up")
    x, y = (side.withColumn("up", up).join(differing, ["path", "up"], "left_semi").drop("up")
            for side in (ours, theirs))
    # New columns, as both sides can be the same table.
    y = y.toDF(*y.columns)
    return x.groupBy("path").cogroup(y.groupBy("path")).applyInPandas(
        _differences, "path string, offset long, length long, status string")
