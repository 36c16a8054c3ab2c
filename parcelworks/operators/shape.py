"""Skewness and kurtosis statistics, and iterative tail trimming to bring both within thresholds."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode, when

from parcelworks.functions.sqltext import as_double
from parcelworks.operators.outliers import TailQuantiles
from parcelworks.operators.quantiles import interpolate
from parcelworks.operators.value_index import ValueIndex
from parcelworks.sources.literal import create_local_df

# Common rule-of-thumb thresholds for approximate normality.
MAX_SKEW = 2.0
MAX_EXCESS_KURTOSIS = 7.0

# Per-group aggregates required by `DistributionShape.pooled`, in addition to count, min and max.
VARIANCE_AGGREGATES = {"mean": "avg(_value)", "m2": "var_pop(_value)"}
MOMENT_AGGREGATES = {
    **VARIANCE_AGGREGATES,
    "m3": "coalesce(skewness(_value), 0) * pow(var_pop(_value), 1.5)",
    "m4": "coalesce(kurtosis(_value) + 3, 0) * pow(var_pop(_value), 2)",
}


@dataclass(frozen=True)
class DistributionShape:
    """Count, range and moments of a distribution, without small-sample bias correction.

    Statistics that are undefined because of empty input or zero variance are None.
    """

    n: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None
    skew: float | None = None
    excess_kurtosis: float | None = None

    @classmethod
    def pooled(cls, group_stats: pd.DataFrame) -> DistributionShape:
        """Pool per-group ``rows``, ``low``, ``high`` and moment aggregates into overall statistics.

        Skewness and kurtosis are None if only the `VARIANCE_AGGREGATES` are available.
        """
        if group_stats.empty:
            return cls()
        counts, lows, highs = (
            group_stats[name].to_numpy() for name in ("rows", "low", "high")
        )
        n = int(counts.sum())
        low = float(lows.min())
        high = float(highs.max())
        if low == high:
            return cls(n, low, high, mean=low, variance=0.0)

        means, m2 = (group_stats[name].to_numpy() for name in VARIANCE_AGGREGATES)
        mean = np.average(means, weights=counts)
        delta = means - mean
        variance = np.average(m2 + delta * delta, weights=counts)
        if "m3" not in group_stats:
            return cls(n, low, high, float(mean), float(variance))

        m3 = group_stats["m3"].to_numpy()
        m4 = group_stats["m4"].to_numpy()
        pooled_m3 = np.average(m3 + delta * (3 * m2 + delta * delta), weights=counts)
        pooled_m4 = np.average(
            m4 + delta * (4 * m3 + delta * (6 * m2 + delta * delta)), weights=counts
        )
        moments = mean, variance, pooled_m3 / variance**1.5, pooled_m4 / variance**2 - 3
        return cls(n, low, high, *map(float, moments))

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation."""
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None

    @property
    def is_acceptable(self) -> bool:
        """Whether skewness and kurtosis are defined and within the thresholds."""
        if self.skew is None:
            return False
        return (
            abs(self.skew) <= MAX_SKEW
            and abs(self.excess_kurtosis) <= MAX_EXCESS_KURTOSIS
        )


def compute_shapes_by_selection(
    df: DataFrame, columns: Sequence[str], selections: Mapping[str, Column]
) -> dict[tuple[str, str], DistributionShape]:
    """Compute each column's distribution shape under each named row filter, in a single pass."""
    series_keys = [(selection, name) for selection in selections for name in columns]
    values = [
        when(selections[selection], expr(as_double(name)))
        for selection, name in series_keys
    ]
    aggregates = {
        "rows": "count(*)",
        "low": "min(_value)",
        "high": "max(_value)",
        **MOMENT_AGGREGATES,
    }
    group_stats = (
        df.select(posexplode(array(*values)).alias("_series", "_value"))
        .where("_value IS NOT NULL")
        .groupBy("_series")
        .agg(*(expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()))
        .toArrow()
        .to_pandas()
    )
    return {
        key: DistributionShape.pooled(group_stats[group_stats["_series"] == i])
        for i, key in enumerate(series_keys)
    }


def trim_until_acceptable(
    df: DataFrame, tails: Sequence[TailQuantiles], max_cuts: int = 50
) -> DataFrame:
    """Iteratively trim each column's ``tails`` until its skewness and kurtosis are acceptable.

    Columns are trimmed independently. The result has one row per column and iteration, and the
    last row for a column gives the range of values to keep.

    The values remaining after any number of trims are contiguous in sorted order, so all iterations
    share one `ValueIndex`. Extra passes are needed only to refine buckets that contain a cutoff,
    and each pass refines the buckets for all predicted cutoffs at once.
    """
    index = ValueIndex.of_columns(
        df, [quantiles.column for quantiles in tails], MOMENT_AGGREGATES
    )
    while True:
        simulations = [
            _simulate_trimming(index, series, quantiles, max_cuts)
            for series, quantiles in enumerate(tails)
        ]
        buckets_to_split = [
            (series, idx)
            for series, (_, bucket_indices) in enumerate(simulations)
            for idx in bucket_indices
        ]
        if not buckets_to_split:
            break
        index.split(buckets_to_split)

    rows = [
        (
            quantiles.column,
            iteration,
            s.n,
            s.low,
            s.high,
            s.skew,
            s.excess_kurtosis,
            s.is_acceptable,
        )
        for quantiles, (shapes, _) in zip(tails, simulations)
        for iteration, s in enumerate(shapes)
    ]
    schema = (
        "column_name string, iteration int, n bigint, min_value double, max_value double,"
        " skew double, excess_kurtosis double, shape_ok boolean"
    )
    return create_local_df(df.sparkSession, rows, schema)


def _simulate_trimming(
    index: ValueIndex, series: int, quantiles: TailQuantiles, max_cuts: int
) -> tuple[list[DistributionShape], set[int]]:
    """Simulate trimming one series and return its shape per iteration and the buckets to split.

    The shapes are exact if no bucket needs splitting, and approximate otherwise.
    """
    buckets = index.buckets(series)
    lows = buckets["low"].to_numpy()
    highs = buckets["high"].to_numpy()
    offsets = np.append(buckets["start"].to_numpy(), index.size(series))
    buckets_to_split: set[int] = set()

    def get_rank_bounds(position: float) -> tuple[int, int]:
        """Return the number of values below, and at or below, the quantile at ``position``."""
        bucket_indices = [
            index.locate(series, rank)
            for rank in (math.floor(position), math.ceil(position))
        ]
        unresolved = {idx for idx in bucket_indices if lows[idx] < highs[idx]}
        if unresolved:
            buckets_to_split.update(unresolved)
            return math.ceil(position), math.floor(position) + 1
        cutoff = interpolate(*lows[bucket_indices], position)
        return (
            offsets[highs.searchsorted(cutoff)],
            offsets[lows.searchsorted(cutoff, side="right")],
        )

    shapes: list[DistributionShape] = []
    start, stop = 0, index.size(series)
    while True:
        bucket_slice = slice(
            index.locate(series, start), index.locate(series, stop - 1) + 1
        )
        shape = (
            DistributionShape.pooled(buckets.iloc[bucket_slice])
            if start < stop
            else DistributionShape()
        )
        shapes.append(shape)
        if shape.is_acceptable or shape.skew is None or len(shapes) > max_cuts:
            return shapes, buckets_to_split
        rank_span = stop - 1 - start
        if quantiles.upper is not None:
            stop, _ = get_rank_bounds(start + quantiles.upper * rank_span)
        if quantiles.lower is not None:
            _, start = get_rank_bounds(start + quantiles.lower * rank_span)
