"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import is_local
from marketlake.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. For jobs that write their results elsewhere."""
    with storage.temporary_folder(spark, get_checkpoint_dir(spark), "job") as scope_dir:
        token = _scratch_scope_dir.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope_dir.reset(token)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage, deleted when the active ``scratch_scope`` (or else the application) exits."""
    if scope_dir := _scratch_scope_dir.get():
        return storage.create_unique_dir(spark, scope_dir, purpose)
    return storage.create_unique_dir(
        spark, get_checkpoint_dir(spark), purpose, remove_on_exit=True
    )


def materialize(
    frame: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage. Unlike a checkpoint, it also supports column pruning and gives the
    planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection.

    Intended for actions that write their results. Re-evaluating a DataFrame afterwards repeats its shuffles.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
