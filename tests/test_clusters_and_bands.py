"""Test k-means and the bootstrap against exhaustive enumeration of cluster assignments and resamples."""

import itertools

import numpy as np
import pytest

from parcelworks.models.clusters import fit_clusters
from parcelworks.operators.bootstrap import compute_bootstrap_sums, compute_trend_bands
from parcelworks.operators.reduction import FAN_IN, reduce_blocks
from tests.support import table, values


def compute_inertia(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def test_reduce_blocks_runs_one_task_per_partition(spark):
    df = spark.range(0, 700, 1, FAN_IN + 6).selectExpr("double(id)")
    assert reduce_blocks(
        df, lambda block: np.array([1, block.sum()]), np.add
    ).tolist() == [70, sum(range(700))]


def test_clusters_minimize_inertia(spark):
    points = np.random.default_rng(1).standard_normal((8, 2))
    df = table(spark, id=range(8), x=points[:, 0], y=points[:, 1])
    assignments = np.array(
        values(fit_clusters(df, ["x", "y"], 3).assign(df), "cluster")
    )
    min_inertia = min(
        compute_inertia(points, np.array(labels))
        for labels in itertools.product(range(3), repeat=8)
    )
    assert compute_inertia(points, assignments) == pytest.approx(min_inertia)


def test_single_outlier_gets_its_own_cluster(spark):
    df = spark.range(30_000).selectExpr("IF(id = 7, 1e6, id % 2 * 10 + rand(1)) AS x")
    centres = sorted(centre for (centre,) in fit_clusters(df, ["x"], 3).centres)
    assert centres == pytest.approx([0.5, 10.5, 1e6], abs=0.02)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    df = table(spark, id=range(61), x=[0.1, 0.7] * 30 + [None])
    assert values(fit_clusters(df, ["x"]).assign(df), "centre") == [
        [0.1],
        [0.7],
    ] * 30 + [None]
    assert set(values(fit_clusters(df.limit(0), ["x"]).assign(df), "cluster")) == {None}


def test_every_resample_draws_exactly_n_rows(spark):
    sums = compute_bootstrap_sums(spark.range(20_000), "id", ["1", "id"], 1_000)
    assert set(sums[:, 0]) == {20_000} and sums[0, 1] == sum(range(20_000))
    assert sums[1:, 1].std() == pytest.approx(
        np.arange(20_000).std() * 20_000**0.5, rel=0.1
    )


def test_trend_bands_are_within_exact_bootstrap_quantiles(spark):
    x = np.array([1.0, 2, 2, 5, 9])
    y = np.array([3.0, 1, 4, 9, 7])
    df = table(spark, id=range(6), x=[*x, None], flat=[2.0] * 6, y=[*y, 1.0])
    bands = compute_trend_bands(
        df, "id", "y", ["x", "flat"], resamples=2_000, points=5
    ).collect()
    resamples = [
        list(indices)
        for indices in itertools.product(range(5), repeat=5)
        if np.ptp(x[list(indices)])
    ]
    coefs = np.array([np.polyfit(x[indices], y[indices], 1) for indices in resamples])

    assert [row[:4] for row in bands] == [
        ("x", point, 5, 1.0 + 2 * point) for point in range(5)
    ]
    for row in bands:
        limits = np.quantile(
            coefs @ [row.x, 1], [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
        )
        assert row.fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), row.x))
        assert limits[0] - 1e-9 <= row.band_low <= limits[1] + 1e-9
        assert limits[2] - 1e-9 <= row.band_high <= limits[3] + 1e-9
