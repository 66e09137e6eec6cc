"""Versioned snapshot tables on plain Parquet.

Parquet has no MERGE, so a keyed upsert or a replace writes the table's whole
new contents to a new version folder. Readers take the newest version whose
write committed (it holds Spark's ``_SUCCESS`` marker), so a failed or
half-written replace leaves the previous version readable. One writer per
table is assumed. Tables with a format that supports MERGE can take the same
DataFrames instead.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="
META = "_table"


class SchemaConflict(Exception):
    """A load would change a stored table's key or a column's type."""


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders of a table that hold a committed write, oldest first."""
    fs, jroot = filesystem(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def latest_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def exists(spark: SparkSession, root: str) -> bool:
    return latest_path(spark, root) is not None


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of a table, or None if there is none
    (or an empty table of ``schema`` when one is given)."""
    path = latest_path(spark, root)
    if path is None:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def new_version(root: str) -> str:
    """The folder of a new version, which readers ignore until it is committed."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}"


def commit(spark: SparkSession, version: str) -> None:
    """Marks a version made of several tables as complete, so that readers see
    all of them at once."""
    fs, marker = filesystem(spark, f"{version}/_SUCCESS")
    fs.create(marker).close()


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed versions together: the contents of a table that only
    grows, to which each run adds a version of its own."""
    paths = [f"{root.rstrip('/')}/{v}" for v in committed_versions(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_version(df: DataFrame, root: str, sort_within: list[str] | None = None) -> str:
    """Write ``df`` as the table's new whole contents, in one job, to a new
    version folder; the previous version stays readable until this commits."""
    path = new_version(root)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return path


def replace(df: DataFrame, root: str, key: list[str] | None = None) -> DataFrame:
    """Replace a table's contents and return the committed rows as read back.
    When ``key`` is given the rows are clustered by it inside each file, which
    keeps later keyed joins and lookups cheap."""
    spark = df.sparkSession
    path = write_version(df, root, sort_within=key)
    if key:
        write_meta(spark, root, key, df.schema)
    return spark.read.schema(df.schema).parquet(path)


def read_meta(spark: SparkSession, root: str) -> dict | None:
    """The key and schema recorded with a table, or None for a new table."""
    fs, jroot = filesystem(spark, f"{root.rstrip('/')}/{META}")
    if not fs.exists(jroot):
        return None
    row = spark.read.json(f"{root.rstrip('/')}/{META}").first()
    return None if row is None else {"key": list(row["key"]),
                                     "schema": StructType.fromJson(json.loads(row["schema"]))}


def write_meta(spark: SparkSession, root: str, key: list[str], schema: StructType) -> None:
    spark.createDataFrame([(key, json.dumps(schema.jsonValue()))], "key array<string>, schema string") \
        .coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/{META}")


def check_compatible(spark: SparkSession, root: str, incoming: StructType, key: list[str]) -> None:
    """Raise SchemaConflict when loading ``incoming`` keyed by ``key`` would
    change the stored key or the type of a stored column. New columns and
    columns the load lacks are additive and allowed."""
    meta = read_meta(spark, root)
    if meta is None:
        return
    if meta["key"] != list(key):
        raise SchemaConflict(f"{root}: key {meta['key']} would become {list(key)}")
    stored = {f.name: f.dataType for f in meta["schema"].fields}
    for f in incoming.fields:
        if f.name in stored and stored[f.name] != f.dataType:
            raise SchemaConflict(f"{root}: column {f.name} {stored[f.name].simpleString()} "
                                 f"would become {f.dataType.simpleString()}")


def upsert(incoming: DataFrame, root: str, key: list[str], rebuild: bool = False) -> DataFrame:
    """Keyed merge: incoming rows replace stored rows with the same key and
    stored rows without a match stay. Incoming rows must be unique on ``key``.
    The merged table is written as a new version and returned as read back.

    A load that changes the stored key or a column type raises
    SchemaConflict; columns added or dropped by the load merge with nulls.
    With ``rebuild`` the stored rows are ignored and the table restarts from
    the incoming rows under the new schema.
    """
    spark = incoming.sparkSession
    stored = None
    if not rebuild:
        check_compatible(spark, root, incoming.schema, key)
        stored = read_latest(spark, root)
    if stored is None:
        merged = incoming
    else:
        kept = stored.join(incoming.select(*key), key, "left_anti")
        merged = incoming.unionByName(kept, allowMissingColumns=True)
    out = replace(merged, root, key)
    write_meta(spark, root, key, merged.schema)
    return out
