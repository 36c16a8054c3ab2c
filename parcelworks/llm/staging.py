"""Staging of intermediate tables in the shared checkpoint directory, and skew-safe joins against them."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from parcelworks.operators.joins import join_many_to_one
from parcelworks.sources.scratch import materialize

# Summary tables have a few fixed-width columns, so this many rows take only a few megabytes.
BROADCAST_ROWS = 100_000

_HOT_KEY_ROWS = 2_000
# While staging, clean up shuffle files on completion and send long texts to Python in small Arrow batches.
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2000000",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and return the staged table.

    This truncates the lineage, so losing an executor never triggers recomputation of earlier steps.
    """
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _STAGE_SETTINGS.items():
            if (previous_value := conf.get(name)) != value:
                stack.callback(conf.set, name, previous_value)
                conf.set(name, value)
        return materialize(df)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Count a narrow staged table and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    return broadcast(staged_df) if staged_df.count() <= BROADCAST_ROWS else staged_df


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow summary table with one row per key, handling skewed join keys.

    The summary is staged and counted. It is broadcast if small; otherwise hot keys are salted.
    """
    summary = stage(summary)
    if summary.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(summary), key, how)
    return join_salted(rows, summary, key, how)


def join_salted(
    rows: DataFrame, staged_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `join_summary`, but always salt hot keys. Use for staged tables known to be too large to broadcast."""
    return join_many_to_one(rows, staged_df, key, how, _HOT_KEY_ROWS)
