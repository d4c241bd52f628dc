"""Stored tables: Parquet folders under a warehouse root on shared storage.

Writes replace a table whole (``overwrite``) or add rows to it (``append``).
Spark's file commit protocol publishes a table's files only when its job
commits, so a rerun after a stop simply rewrites the target: nothing from
the stopped run survives an overwrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_Result = TypeVar("_Result")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a private folder of
    its own, which is then set as the session's checkpoint folder too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    folder = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(folder)
    return folder


def new_root(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def keep_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` kept in shared storage, for plans that read them more than once.

    Joined to an aggregate, the sales of one hot key would all meet in one
    task; joined to kept rows, Spark splits them at run time.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of a warehouse root."""
    return spark.read.parquet(table_location(root, name))


def write_table(df: DataFrame, root: str, name: str, *, mode: str = "overwrite") -> None:
    """Store ``df`` as table ``name``, replacing it (``overwrite``) or adding to it (``append``)."""
    df.write.mode(mode).parquet(table_location(root, name))


def at_once(spark: SparkSession, steps: Iterable[Callable[[], _Result]]) -> list[_Result]:
    """Run steps that don't need each other at the same time; their results in order.

    Most jobs end with a few long tasks or have fewer tasks than there are cores.
    Jobs of other steps use the cores that are left. If a step fails, so does the
    call, once the others have ended.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Store each of ``tables`` under its name, replacing it, all at the same time."""
    at_once(spark, (partial(write_table, df, root, name) for name, df in tables.items()))


def stored_rows(spark: SparkSession, root: str, name: str) -> int:
    """Number of rows stored in a table (0 when it does not exist yet)."""
    try:
        return read_stored(spark, root, name).count()
    except Exception as exc:  # a missing folder reads as an empty table
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 0
        raise
