"""Helpers for converting embedding columns to matrices, and for geometry on the unit sphere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    greatest,
    size,
    when,
)

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import flatten_list_array, lengths_to_segment_ids, ranges

_GRID_POINTS = 20_000


def select_id_and_vector(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, nulling vectors that are empty, zero, or have null or non-finite elements."""
    vector = column(vector_col)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    # NaN sorts above infinity, so checking the maximum absolute value detects both.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (
        (size(array_compact(vector)) == size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return df.select(
        column(id_col).cast("long").alias("id"), when(is_valid, vector).alias("vector")
    )


def count_and_dimension(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the number of non-null vectors and their maximum dimension (at least 1)."""
    count, dimension = vectors_df.agg(
        F.count("vector"), F.max(array_size("vector"))
    ).first()
    return count, dimension or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to ``dimension``."""
    values, offsets = flatten_list_array(vectors)
    values = values.to_numpy().astype(np.float64)
    lengths = np.diff(offsets)
    if (lengths == dimension).all():
        return values.reshape(len(lengths), dimension)
    matrix = np.zeros((len(lengths), max(dimension, lengths.max())))
    matrix[lengths_to_segment_ids(lengths), ranges(0, lengths)] = values
    return matrix[:, :dimension]


def l2_normalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-length rows and their original norms. Prescaling avoids overflow, and zero rows stay zero."""
    scales = np.abs(matrix).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    scaled = matrix / scales
    norms = np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)
    return scaled / norms, (norms * scales).ravel()


def random_rotation(rng: np.random.Generator, dimension: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def squared_projection_threshold(
    projected_dims: int, dimension: int, probability: float
) -> float:
    """Return the squared norm that ``projected_dims`` coordinates of a random unit vector exceed with ``probability``.

    The squared norm is Beta distributed. Its tail is integrated over the angle, where the density is smooth.
    """
    if projected_dims >= dimension:
        return 1.0
    angles = (np.arange(_GRID_POINTS) + 0.5) * (np.pi / 2 / _GRID_POINTS)
    remaining_dims = dimension - projected_dims
    log_density = (projected_dims - 1) * np.log(np.cos(angles)) + (
        remaining_dims - 1
    ) * np.log(np.sin(angles))
    tail_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.cos(angles[np.searchsorted(tail_mass, probability * tail_mass[-1])]) ** 2
    )
