"""Quantiles of many columns at once, exact or within a given rank error.

Spark's ``percentile`` buffers every distinct value of a column in one task, and its approximate
form does not interpolate. This implementation avoids that buffer by using a few counting passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelworks.operators.value_index import ValueIndex
from parcelworks.sources.literal import create_local_df


@dataclass(frozen=True)
class Quantiles:
    """A column's non-missing count and its quantiles, which are None if the count is zero."""

    count: int
    values: tuple[float | None, ...]


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute the quantiles of each column, ignoring missing values.

    The p-quantile is linearly interpolated at position p * (n - 1) of the n sorted values. A positive
    ``rank_error`` allows an error of up to ``rank_error * n`` ranks in exchange for fewer passes.
    """
    if not columns:
        return {}
    index = ValueIndex.of_columns(df, columns)
    return dict(
        zip(
            columns,
            compute_quantiles_from_index(
                index, len(columns), probabilities, rank_error
            ),
        )
    )


def build_quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> DataFrame:
    """Return `compute_quantiles` results as a DataFrame with one row per column and probability."""
    rows = [
        (name, probability, quantiles.count, value)
        for name, quantiles in compute_quantiles(
            df, columns, probabilities, rank_error
        ).items()
        for probability, value in zip(probabilities, quantiles.values)
    ]
    schema = "column_name string, probability double, n bigint, quantile_value double"
    return create_local_df(df.sparkSession, rows, schema)


def compute_quantiles_from_index(
    index: ValueIndex,
    num_series: int,
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> list[Quantiles]:
    """Compute quantiles for the first ``num_series`` series of an index, refining it as needed."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, got {list(probabilities)}"
        )
    sizes = [index.size(series) for series in range(num_series)]
    pending_ranks = {
        (series, round_fn(probability * (size - 1)))
        for series, size in enumerate(sizes)
        for probability in probabilities
        for round_fn in (math.floor, math.ceil)
        if size
    }

    rank_values: dict[tuple[int, int], float] = {}
    while pending_ranks:
        for series, rank in pending_ranks:
            value = _get_value_at_rank(
                index, series, rank, slack=rank_error * sizes[series]
            )
            if value is not None:
                rank_values[series, rank] = value
        pending_ranks -= rank_values.keys()
        if pending_ranks:
            index.split(
                (series, index.locate(series, rank)) for series, rank in pending_ranks
            )

    def get_quantile(series: int, position: float) -> float:
        lower = rank_values[series, math.floor(position)]
        upper = rank_values[series, math.ceil(position)]
        return interpolate(lower, upper, position)

    return [
        Quantiles(
            size,
            tuple(
                get_quantile(series, p * (size - 1)) if size else None
                for p in probabilities
            ),
        )
        for series, size in enumerate(sizes)
    ]


def interpolate(lower: float, upper: float, position: float) -> float:
    """Interpolate linearly between adjacent sorted values by the fractional part of ``position``."""
    return lower if lower == upper else lower + (upper - lower) * (position % 1)


def _get_value_at_rank(
    index: ValueIndex, series: int, rank: int, slack: float
) -> float | None:
    """Return the value at ``rank`` to within ``slack`` ranks, or None if its bucket is too coarse."""
    buckets = index.buckets(series)
    bucket_index = index.locate(series, rank)
    low, high, row_count, start = (
        buckets[name].iat[bucket_index] for name in ("low", "high", "rows", "start")
    )
    if rank == start or low == high:
        return float(low)
    if rank == start + row_count - 1:
        return float(high)
    if row_count <= slack and math.isfinite(high - low):
        return float(low + (high - low) * (rank - start) / (row_count - 1))
    return None
