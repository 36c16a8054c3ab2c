"""Spark session helpers. The library runs on any session and leaves its configuration unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_session(app_name: str = "parcelworks") -> SparkSession:
    """Get or create the session for command-line runs. Cluster settings come from ``spark-submit``.

    In local mode, the checkpoint directory defaults to a path in the warehouse so later runs can find it.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    if sc.master.startswith("local") and not spark.conf.get(_CHECKPOINT_DIR, None):
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        return SparkSession.builder.config(
            _CHECKPOINT_DIR, checkpoint_dir
        ).getOrCreate()
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
