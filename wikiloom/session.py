"""Session helpers: where jobs keep durable intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their snapshots and cut lineage there, so that a lost executor
    never loses work that a later stage needs. On a cluster the setting must
    be present. A local session without it gets a fresh temporary folder, so
    that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wikiloom-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    For tables that several later steps read: they are computed once, a lost
    executor costs no recomputation, and the optimizer knows their size, so
    it broadcasts them only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = fresh_dir(df.sparkSession, name)
    if (kept := _staged.get()) is not None:
        kept.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made in this run."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


@contextmanager
def staged_for_now(spark: SparkSession) -> Iterator[None]:
    """What :func:`staged` writes inside is removed at the end, so that a job that
    runs for long holds no more than its current step needs."""
    made: list[str] = []
    before = _staged.set(made)
    try:
        yield
    finally:
        _staged.reset(before)
        for path in made:
            remove_folder(spark, path)
