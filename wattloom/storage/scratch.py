"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result used by several steps is written once as Parquet. Unlike a cached DataFrame, it survives executor
loss and overwrites of its sources. Downstream steps also benefit from column pruning, and Spark has
accurate size statistics when deciding whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattloom.storage.files import OwnedFolder
from wattloom.storage.sizing import bounded_writer

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return context.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(spark, parent, "wattloom")
    folder.remove_at_exit()
    return folder.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application ends."""
    return f"{_session_folder(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str, bounded: bool
) -> DataFrame:
    with bounded_writer(rows) if bounded else nullcontext(rows.write) as writer:
        writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, bounded: bool = True) -> DataFrame:
    """Eagerly compute `rows` and return a Parquet-backed copy, valid until the Spark application ends.

    Pass `bounded=False` to keep the session's task sizing for data that expands little when decoded, such as text.
    """
    return _materialize_to_parquet(
        rows.sparkSession, rows, scratch_path(rows.sparkSession, "rows"), bounded
    )


@contextmanager
def short_lived(
    spark: SparkSession, bounded: bool = True
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose output is deleted on context exit, for long-running applications."""
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), "wattloom")
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{folder.path}/{uuid4().hex}", bounded
        )
    finally:
        folder.remove()
