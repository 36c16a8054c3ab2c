"""Intermediate results that survive executor loss.

Data that is read repeatedly during fitting is cached and then unpersisted. Data that a returned
DataFrame depends on is written as Parquet under the cluster's ``spark.checkpoint.dir``, which
truncates its lineage and allows column pruning in later passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelworks.sources.folders import OwnedFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_work_dir(spark: SparkSession) -> str:
    """Return the library's working directory under the shared checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{checkpoint_dir.rstrip('/')}/parcelworks"


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new shared folder, deleted when the active `scratch_scope` (or else the application) exits."""
    folder = OwnedFolder(spark, f"{get_work_dir(spark)}/scratch/{uuid.uuid4().hex}")
    folder.remove_at_exit()
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block or decorated function.

    DataFrames backed by them cannot be read afterwards, so write or collect results inside the scope.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def get_path_or_scratch(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, or a scratch folder for callers that don't need to keep a job's files."""
    return create_scratch_folder(spark) if path is None else str(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    folder = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block. An already cached DataFrame stays cached on exit."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()
