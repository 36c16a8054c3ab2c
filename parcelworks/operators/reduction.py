"""Matrix-valued aggregates, computed with NumPy on Arrow batches and merged by tree reduction."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Summary = TypeVar("Summary")

FAN_IN = 64


def reduce_blocks(
    df: DataFrame,
    summarize: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Reduce a DataFrame of doubles to a single summary, or return None if it is empty.

    ``summarize`` receives one batch of rows at a time, with nulls as NaN. ``merge`` must be
    associative and commutative, and a summary's size must not depend on the row count. Each input
    partition runs as one task, and no process receives much more than `FAN_IN` summaries.
    """

    def reduce_to_batch(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [cloudpickle.dumps(reduce(merge, summaries, first))]}
            )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(
            summarize(_batch_to_numpy(batch)) for batch in batches if batch.num_rows
        )

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(
            cloudpickle.loads(value.as_py())
            for batch in batches
            for value in batch.column(0)
        )

    partial_df = df.mapInArrow(summarize_partition, "summary binary")
    num_partitions = partial_df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partial_df = partial_df.repartition(num_partitions).mapInArrow(
            merge_summaries, "summary binary"
        )
    summaries = [cloudpickle.loads(row.summary) for row in partial_df.collect()]
    return reduce(merge, summaries) if summaries else None


def _batch_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.array(columns, dtype=float).T
