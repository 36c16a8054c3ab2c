"""Bootstrap resampling without duplicating rows, and confidence bands for trend lines.

A resample draws n of the n rows with replacement. Rows are hashed into buckets by key. Each resample's
draws are allocated across buckets and then within each bucket, which gives the same distribution.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.sqltext import as_double, double_literal, quoted
from parcelworks.operators.missing import is_complete
from parcelworks.operators.quantiles import compute_quantiles
from parcelworks.operators.summaries import compute_column_statistics
from parcelworks.session import get_parallelism
from parcelworks.sources.literal import create_local_df

_MAX_BUCKETS = 4_096
_BUCKETS_PER_TASK = 4
_ROWS_PER_BLOCK = 256
_BANDS_SCHEMA = "variable string, point int, n bigint, x double, fitted double, band_low double, band_high double"


def compute_bootstrap_sums(
    df: DataFrame, key: str, values: Sequence[str], resamples: int, seed: int = 0
) -> np.ndarray:
    """Sum the SQL expressions in ``values``, returning one row for the original data, then one per resample."""
    num_buckets = min(
        _BUCKETS_PER_TASK * get_parallelism(df.sparkSession), _MAX_BUCKETS
    )
    bucketed = df.selectExpr(
        f"pmod(xxhash64({quoted(key)}), {num_buckets}) AS lane",
        *(
            f"CAST({value} AS DOUBLE) AS value{index}"
            for index, value in enumerate(values)
        ),
    )
    counts = dict(bucketed.groupBy("lane").count().collect())
    sizes = np.array([counts.get(bucket, 0) for bucket in range(num_buckets)])
    shape = (resamples + 1, len(values))
    if not counts:
        return np.zeros(shape)
    draw_counts = np.random.default_rng(seed).multinomial(
        sizes.sum(), sizes / sizes.sum(), resamples
    )
    draws_by_bucket = df.sparkSession.sparkContext.broadcast(draw_counts.T)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, current_bucket = np.zeros(shape), None
        for bucket, block in _iter_blocks_by_bucket(batches):
            if bucket != current_bucket:
                current_bucket = bucket
                rng = np.random.default_rng([seed, bucket + 1])
                rows_left = sizes[bucket]
                draws_left = draws_by_bucket.value[bucket]
            draws = rng.binomial(draws_left, len(block) / rows_left)
            rows_left = rows_left - len(block)
            draws_left = draws_left - draws
            indices = np.repeat(
                np.arange(resamples) * len(block), draws
            ) + rng.integers(len(block), size=draws.sum())
            sums[0] += block.sum(axis=0)
            sums[1:] += (
                np.bincount(indices, minlength=resamples * len(block)).reshape(
                    resamples, -1
                )
                @ block
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partitioned = bucketed.repartition(
        get_parallelism(df.sparkSession), "lane"
    ).sortWithinPartitions(*bucketed.columns)
    totals = (
        partitioned.mapInArrow(sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    return totals.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)


def compute_trend_bands(
    df: DataFrame,
    key: str,
    target: str,
    variables: Sequence[str],
    confidence: float = 0.95,
    resamples: int = 1_000,
    points: int = 100,
) -> DataFrame:
    """Fit a least-squares line of ``target`` on each variable, with a percentile bootstrap band.

    Both are evaluated at evenly spaced ``points`` across the variable's range. Only rows with the
    target and all variables are used. A constant variable produces no rows, and resamples in which
    the variable has zero variance are excluded.
    """
    if not 0 < confidence < 1 or resamples < 1 or points < 2:
        raise ValueError(
            "Need 0 < confidence < 1, at least one resample and at least two points"
        )
    valid_df = df.filter(is_complete(df, [target, *variables]))
    bounds = compute_column_statistics(valid_df, variables, ["min", "max"])
    varying = [name for name, (low, high) in bounds.items() if low != high]
    if not varying:
        return create_local_df(df.sparkSession, [], _BANDS_SCHEMA)

    # Centre on the medians so the sums stay accurate whether or not a resample includes an outlier.
    medians = {
        name: q.values[0]
        for name, q in compute_quantiles(
            valid_df, [target, *varying], [0.5], 0.05
        ).items()
    }
    y, *xs = (
        f"({as_double(name)} - {double_literal(medians[name])})"
        for name in (target, *varying)
    )
    moments = [product for x in xs for product in (x, f"{x} * {x}", f"{x} * {y}")]
    n, sum_y, *sums = compute_bootstrap_sums(
        valid_df, key, ["1", y, *moments], resamples
    ).T

    rows = []
    for name, (sum_x, sum_xx, sum_xy) in zip(
        varying, np.reshape(sums, (len(varying), 3, -1))
    ):
        centred_sum_xx = sum_xx - sum_x**2 / n
        has_variance = centred_sum_xx > 1e-12 * sum_xx
        slopes = (sum_xy - sum_x * sum_y / n) / np.where(
            has_variance, centred_sum_xx, np.nan
        )
        grid = np.linspace(*bounds[name], points)
        fitted = (
            medians[target]
            + sum_y / n
            + slopes * (grid[:, None] - medians[name] - sum_x / n)
        )
        tails = [(1 - confidence) / 2, (1 + confidence) / 2]
        band = np.nanquantile(fitted[:, 1:], tails, axis=1, method="inverted_cdf")
        rows += [
            (name, point, int(n[0]), *values)
            for point, values in enumerate(zip(grid, fitted[:, 0], *band))
        ]
    return create_local_df(df.sparkSession, rows, _BANDS_SCHEMA)


def _iter_blocks_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield small blocks of rows, each from a single bucket. The input must be sorted by bucket."""
    for batch in batches:
        buckets, *values = (column.to_numpy() for column in batch.columns)
        block = np.column_stack(values)
        for bucket, offset, size in zip(
            *np.unique(buckets, return_index=True, return_counts=True)
        ):
            for start in range(offset, offset + size, _ROWS_PER_BLOCK):
                yield int(bucket), block[
                    start : min(start + _ROWS_PER_BLOCK, offset + size)
                ]
