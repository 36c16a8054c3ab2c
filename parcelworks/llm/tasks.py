"""Running NumPy code on a table in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import flatten_binary_array, run_start_mask
from parcelworks.session import get_parallelism

Columns = Sequence[Sequence]


def sanitize_text(text_col: str) -> Column:
    """A text column with null read as empty, and U+FFFD in place of bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(column(text_col).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` alone, which is all that most operators need."""
    return docs.select(
        column(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, for work that yields plain lists of columns in the order of ``schema``."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_fields)
        release_memory()

    return df.mapInArrow(run, fields)


def release_memory() -> None:
    """Hand a task's freed memory back. Its worker lives on, and would keep the sum of all allocators' peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply ``work`` to slices of rows that hold about ``slice_bytes`` in their ``text`` column."""
    return map_batches(
        df, lambda batches: map(work, iter_text_slices(batches, slice_bytes)), schema
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``slice_bytes`` of ``text``. A longer text is a slice by itself."""
    for batch in batches:
        for rows in iter_bounded_slices(
            flatten_binary_array(batch["text"])[1], slice_bytes
        ):
            yield batch[rows]


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of consecutive runs that hold at most ``limit`` elements together, or else one run."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply ``work`` to several whole groups at a time, about ``slice_bytes`` of their ``data`` column.

    The caller must have bounded the groups. Unlike ``applyInArrow``, this doesn't pay a call for
    each of many tiny groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        held: list[pa.RecordBatch] = []
        held_bytes = 0
        for batch in batches:
            keys = batch[key].to_numpy()
            bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
            offsets = flatten_binary_array(batch["data"])[1][bounds]
            for groups in iter_bounded_slices(offsets, slice_bytes):
                rows = batch[bounds[groups.start] : bounds[groups.stop]]
                size = offsets[groups.stop] - offsets[groups.start]
                if (
                    held
                    and held_bytes + size > slice_bytes
                    and rows[key][0] != held[-1][key][-1]
                ):
                    yield from work(pa.Table.from_batches(held).combine_chunks())
                    held, held_bytes = [], 0
                held.append(rows)
                held_bytes += size
        if held:
            yield from work(pa.Table.from_batches(held).combine_chunks())

    grouped = df.repartition(
        get_parallelism(df.sparkSession), key
    ).sortWithinPartitions(key)
    return map_batches(grouped, run, schema)
