"""Compute pairwise column correlations in a single pass."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from parcelworks.functions.sqltext import as_double, quoted
from parcelworks.operators.reduction import reduce_blocks
from parcelworks.operators.value_index import ValueIndex
from parcelworks.sources.literal import create_local_df

# A centred sum of squares below this fraction of the uncentred sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


class _Comoments(NamedTuple):
    """Co-moment matrices whose entry (i, j) covers the rows where columns i and j are both non-missing.

    ``means`` and the centred ``squares`` refer to column i. If that column is constant in these
    rows, its sum of squares is exactly 0.
    """

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n`` pairwise-complete rows.

    ``r`` is null if either column is constant in those rows. Booleans are treated as 0 and 1.
    """
    numeric_df = df.selectExpr(
        *(f"{as_double(name)} AS {quoted(name)}" for name in columns)
    )
    comoments = reduce_blocks(numeric_df, _compute_comoments, _merge_comoments)
    pairs = itertools.product(range(len(columns)), repeat=2)
    return _build_correlation_table(df, columns, comoments, pairs)


def rank_by_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, rank all columns by their signed correlation with it, in descending order."""
    window_spec = "PARTITION BY column_name ORDER BY r DESC NULLS LAST, other_column"
    return pearson_matrix(df, columns).selectExpr(
        "column_name",
        "other_column",
        "r",
        f"row_number() OVER ({window_spec}) AS position",
    )


def approx_spearman_pairs(
    df: DataFrame, columns: Sequence[str], error: float = 0.01
) -> DataFrame:
    """Approximate Spearman's ``r`` within ``error`` for each pair, over rows complete in all ``columns``.

    To avoid sorting, each value is assigned the exact mean rank of its bucket, a narrow value range.
    If each bucket holds less than a fraction s of the rows, a column's rank error is under s times
    the standard deviation of its ranks, regardless of ties, which changes r by less than 2s.
    """
    numeric_df = df.selectExpr(
        *(f"{as_double(name)} AS {quoted(name)}" for name in columns)
    )
    numeric_df = numeric_df.dropna()
    index = ValueIndex.of_columns(numeric_df, columns)
    index.split_down_to(max(1, int(index.size(0) * error / 2)))
    rank_lookups = [
        (buckets["low"].to_numpy(), (buckets["start"] + buckets["rows"] / 2).to_numpy())
        for buckets in map(index.buckets, index.series())
    ]

    def compute_rank_comoments(block: np.ndarray) -> _Comoments:
        ranks = [
            mean_ranks[lower_bounds.searchsorted(column, side="right") - 1]
            for (lower_bounds, mean_ranks), column in zip(rank_lookups, block.T)
        ]
        return _compute_comoments(np.array(ranks).T)

    comoments = reduce_blocks(numeric_df, compute_rank_comoments, _merge_comoments)
    return _build_correlation_table(
        df, columns, comoments, itertools.combinations(range(len(columns)), 2)
    )


def _compute_comoments(block: np.ndarray) -> _Comoments:
    """Compute co-moments with matrix products, recomputing pairs that lost precision on their complete rows."""
    comoments, lost_precision = _compute_shifted_comoments(block)
    for i, j in np.argwhere(np.triu(lost_precision | lost_precision.T, 1)):
        pair = block[:, [i, j]]
        pair_comoments, _ = _compute_shifted_comoments(
            pair[~np.isnan(pair).any(axis=1)]
        )
        for matrix, pair_matrix in zip(comoments, pair_comoments):
            matrix[i, j], matrix[j, i] = pair_matrix[0, 1], pair_matrix[1, 0]
    return comoments


def _compute_shifted_comoments(block: np.ndarray) -> tuple[_Comoments, np.ndarray]:
    """Compute co-moments by shifting each column by its first value, and flag entries that lost precision."""
    is_present = ~np.isnan(block)
    origin = np.nan_to_num(block[is_present.argmax(axis=0), np.arange(block.shape[1])])
    shifted = np.where(is_present, block - origin, 0.0)
    mask = is_present.astype(float)

    counts = mask.T @ mask
    sums = shifted.T @ mask
    squares = np.square(shifted).T @ mask
    offsets = sums / np.maximum(counts, 1)
    centred_squares = squares - sums * offsets
    products = shifted.T @ shifted - sums * sums.T / np.maximum(counts, 1)
    comoments = _Comoments(counts, origin[:, None] + offsets, centred_squares, products)
    return comoments, centred_squares < _CANCELLATION_THRESHOLD * squares


def _merge_comoments(left: _Comoments, right: _Comoments) -> _Comoments:
    """Merge two sets of co-moments (Chan, Golub and LeVeque, 1979)."""
    counts = left.rows + right.rows
    right_weight = right.rows / np.maximum(counts, 1)
    delta = right.means - left.means
    return _Comoments(
        counts,
        means=np.where(left.rows == 0, right.means, left.means + delta * right_weight),
        squares=left.squares
        + right.squares
        + delta * delta * (left.rows * right_weight),
        products=left.products
        + right.products
        + delta * delta.T * (left.rows * right_weight),
    )


def _build_correlation_table(
    df: DataFrame,
    columns: Sequence[str],
    comoments: _Comoments | None,
    pairs: Iterable[tuple[int, int]],
) -> DataFrame:
    counts, _, squares, products = comoments or np.zeros(
        (4, len(columns), len(columns))
    )

    def compute_correlation(i: int, j: int) -> float | None:
        denominator = math.sqrt(squares[i, j]) * math.sqrt(squares[j, i])
        if not 0 < denominator < math.inf:
            return None
        return 1.0 if i == j else float(np.clip(products[i, j] / denominator, -1, 1))

    records = [
        (
            columns[i],
            columns[j],
            int(counts[i, j]),
            compute_correlation(min(i, j), max(i, j)),
        )
        for i, j in pairs
    ]
    schema = "column_name string, other_column string, n bigint, r double"
    return create_local_df(df.sparkSession, records, schema)
