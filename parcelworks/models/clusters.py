"""k-means clustering in few passes over the data.

One pass reduces the table to a coreset of a few hundred weighted points, sampled to preserve outliers.
Multiple initialisations run on the coreset, and the best is refined on all rows until convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from parcelworks.functions.sqltext import as_double, double_array, double_literal
from parcelworks.operators.reduction import reduce_blocks

_SUMMARY_POINTS_PER_CLUSTER = 64
_NUM_INITIALIZATIONS = 24
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clusters:
    """Cluster centres in the space of ``features``, indexed from 0."""

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster`` and its ``centre``. Both are null if a feature is missing."""
        squared_distance_exprs = (
            " + ".join(
                f"pow({as_double(name)} - {double_literal(coord)}, 2)"
                for name, coord in zip(self.features, centre)
            )
            for centre in self.centres
        )
        distances_expr = (
            f"CAST(array({', '.join(squared_distance_exprs)}) AS ARRAY<DOUBLE>)"
        )
        centres_expr = f"CAST(array({', '.join(map(double_array, self.centres))}) AS ARRAY<ARRAY<DOUBLE>>)"
        cluster_expr = f"CAST(array_position({distances_expr}, array_min({distances_expr})) - 1 AS INT) AS cluster"
        return df.selectExpr("*", cluster_expr).selectExpr(
            "*", f"get({centres_expr}, cluster) AS centre"
        )


class _WeightedPoints(NamedTuple):
    """Points weighted by the number of rows they represent."""

    points: np.ndarray
    weights: np.ndarray


class _ClusterStats(NamedTuple):
    """Each cluster's total weight and weighted sum, plus the point furthest from its nearest centre."""

    weights: np.ndarray
    sums: np.ndarray
    furthest: tuple[float, tuple[float, ...]]

    def merge(self, other: _ClusterStats) -> _ClusterStats:
        return _ClusterStats(
            self.weights + other.weights,
            self.sums + other.sums,
            max(self.furthest, other.furthest),
        )

    def means(self) -> np.ndarray:
        """Return the updated centres, relocating empty clusters to the furthest point."""
        weights = self.weights[:, None]
        return np.where(weights > 0, self.sums / weights.clip(min=1), self.furthest[1])


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int = 8,
    tolerance: float = 0.005,
    seed: int = 0,
) -> Clusters:
    """Fit ``k`` clusters, capped at the number of distinct rows with no missing features.

    Every cluster is non-empty, and its centre is within ``tolerance`` of the mean of its rows.
    """
    if k < 1:
        raise ValueError(f"The number of clusters must be at least 1, got {k}")
    points_df = df.selectExpr(
        *(f"{as_double(name)} AS x{i}" for i, name in enumerate(features))
    ).dropna()
    build_coreset = partial(
        _build_coreset, size=_SUMMARY_POINTS_PER_CLUSTER * k, seed=seed
    )
    coreset = reduce_blocks(
        points_df,
        lambda block: build_coreset(_WeightedPoints(block, np.ones(len(block)))),
        build_coreset,
    )
    if coreset is None:
        return Clusters(tuple(features), ())

    def compute_global_stats(centres: np.ndarray) -> _ClusterStats:
        return reduce_blocks(
            points_df,
            lambda block: _compute_cluster_stats(
                _WeightedPoints(block, np.ones(len(block))), centres
            ),
            _ClusterStats.merge,
        )

    rng = np.random.default_rng(seed)
    candidates = [
        _run_lloyd_iterations(
            partial(_compute_cluster_stats, coreset),
            _init_kmeans_plus_plus(coreset, k, rng),
            tolerance,
        )
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    best_centres = min(
        candidates,
        key=lambda centres: coreset.weights
        @ _squared_distances(coreset.points, centres).min(axis=1),
    )
    return Clusters(
        tuple(features),
        tuple(
            map(
                tuple,
                _run_lloyd_iterations(
                    compute_global_stats, best_centres, tolerance
                ).tolist(),
            )
        ),
    )


def _run_lloyd_iterations(
    compute_stats: Callable[[np.ndarray], _ClusterStats],
    centres: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run Lloyd's algorithm until no cluster is empty and no centre would move by more than ``tolerance``."""
    for _ in range(_MAX_ITERATIONS):
        stats = compute_stats(centres)
        if (
            stats.weights.all()
            and np.linalg.norm(stats.means() - centres, axis=1).max() <= tolerance
        ):
            return centres
        centres = stats.means()
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} steps")


def _build_coreset(*clouds: _WeightedPoints, size: int, seed: int) -> _WeightedPoints:
    cloud = _WeightedPoints(*map(np.concatenate, zip(*clouds)))
    centres = _init_kmeans_plus_plus(cloud, size, np.random.default_rng(seed))
    assignments = _squared_distances(cloud.points, centres).argmin(axis=1)
    weights = np.bincount(assignments, cloud.weights)
    # Average offsets rather than coordinates, so rounding cannot turn duplicates into distinct points.
    offset_sums = [
        np.bincount(assignments, cloud.weights * offsets)
        for offsets in (cloud.points - centres[assignments]).T
    ]
    return _WeightedPoints(centres + (offset_sums / weights).T, weights)


def _init_kmeans_plus_plus(
    cloud: _WeightedPoints, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct centres in proportion to weighted squared distance from the nearest earlier one."""
    centres = []
    sampling_weights = cloud.weights
    min_sq_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        cumulative_weights = np.cumsum(sampling_weights)
        centres.append(
            cloud.points[
                cumulative_weights.searchsorted(
                    rng.random() * cumulative_weights[-1], "right"
                )
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(cloud.points, centres[-1][None])[:, 0]
        )
        sampling_weights = cloud.weights * min_sq_distances
    return np.array(centres)


def _compute_cluster_stats(
    cloud: _WeightedPoints, centres: np.ndarray
) -> _ClusterStats:
    sq_distances = _squared_distances(cloud.points, centres)
    assignments = sq_distances.argmin(axis=1)
    min_sq_distances = sq_distances.min(axis=1)
    sums = [
        np.bincount(assignments, cloud.weights * values, len(centres))
        for values in cloud.points.T
    ]
    furthest = float(min_sq_distances.max()), tuple(
        cloud.points[min_sq_distances.argmax()]
    )
    return _ClusterStats(
        np.bincount(assignments, cloud.weights, len(centres)),
        np.transpose(sums),
        furthest,
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(point_coords, centre_coords) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T)
    )
