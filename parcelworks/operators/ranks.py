"""Global ranking with ties averaged.

Values are partitioned into balanced ranges with exact row counts. Each range is ranked in its own
window partition and offset by the size of the preceding ranges. A heavy hitter (a value that fills
an entire range) gets its rank directly from the counts, so its rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame

from parcelworks.functions.sqltext import (
    as_double,
    double_array,
    double_literal,
    quoted,
)
from parcelworks.operators.value_index import ValueIndex, with_interval
from parcelworks.session import get_parallelism

# Many ranges per task balance the load; capping their number limits the literals in the query plan.
MIN_RANGE_ROWS = 2_000
_MAX_RANGE_ROWS = 2_000_000
_MAX_RANGES = 2**16
_RANGES_PER_TASK = 16


def with_average_rank(
    df: DataFrame, value_column: str, name: str = "avg_rank"
) -> DataFrame:
    """Add the 1-based ascending average rank of ``value_column``. Missing values get a null rank."""
    columns = [quoted(column_name) for column_name in df.columns]
    values_df = df.selectExpr(
        "*", "0 AS _series", f"{as_double(value_column)} AS _value"
    )
    ranked_df = rank_series(values_df.where("_value IS NOT NULL"), {"_rank": "1"})
    unranked_df = values_df.where("_value IS NULL").selectExpr(
        *columns, double_literal(None)
    )
    return ranked_df.selectExpr(*columns, f"_rank AS {quoted(name)}").union(unranked_df)


def rank_series(
    df: DataFrame, weights: Mapping[str, str], centered: bool = False
) -> DataFrame:
    """Rank the non-null ``_value`` column of a long-format DataFrame within each ``_series``.

    ``weights`` maps each output rank column to a SQL expression for the number of observations a
    row represents in that ranking. This lets one sort handle pre-aggregated rows and multiple
    rankings that exclude different rows. If ``centered``, the mean rank (n + 1) / 2 is subtracted.
    """
    index = ValueIndex.of_series(
        df, {name: f"sum({weight})" for name, weight in weights.items()}
    )
    total_rows = sum(index.size(series) for series in index.series())
    if not total_rows:
        return df.selectExpr(
            "*", *(f"{double_literal(None)} AS {name}" for name in weights)
        )

    rows_per_range = total_rows // (_RANGES_PER_TASK * get_parallelism(df.sparkSession))
    ranges = index.ranges(
        max(
            MIN_RANGE_ROWS,
            min(rows_per_range, _MAX_RANGE_ROWS),
            total_rows // _MAX_RANGES,
        )
    )
    offsets = {name: _compute_rank_offsets(ranges, name, centered) for name in weights}
    binned_df = with_interval(df, ranges, "_range")
    is_heavy_hitter = _is_heavy_hitter_sql(ranges)

    ranked_df = binned_df.where(f"NOT ({is_heavy_hitter})").selectExpr(
        "*",
        *(
            f"{double_array(offsets[name])}[_range] + {_rank_within_range_sql(weight)} AS {name}"
            for name, weight in weights.items()
        ),
    )
    if ranges["heavy"].any():
        midranks = {name: offsets[name] + (ranges[name] + 1) / 2 for name in weights}
        midrank_exprs = (
            f"{double_array(midranks[name])}[_range] AS {name}" for name in weights
        )
        ranked_df = ranked_df.union(
            binned_df.where(is_heavy_hitter).selectExpr("*", *midrank_exprs)
        )
    return ranked_df.drop("_range")


def _compute_rank_offsets(ranges: pd.DataFrame, name: str, centered: bool) -> pd.Series:
    """Compute the offsets that convert within-range ranks to global ranks."""
    weights = ranges.groupby("_series")[name]
    offsets = weights.cumsum() - ranges[name]
    return offsets - (weights.transform("sum") + 1) / 2 if centered else offsets


def _rank_within_range_sql(weight: str) -> str:
    cumulative_weight = f"sum({weight}) OVER (PARTITION BY _range ORDER BY _value)"
    tied_weight = f"sum({weight}) OVER (PARTITION BY _range, _value)"
    return f"{cumulative_weight} - ({tied_weight} - 1) / 2"


def _is_heavy_hitter_sql(ranges: pd.DataFrame) -> str:
    """Return a SQL predicate for values that fill an entire range."""
    predicates = [
        f"_series = {series} AND _value IN ({', '.join(map(double_literal, heavy_hitters['low']))})"
        for series, heavy_hitters in ranges[ranges["heavy"]].groupby("_series")
    ]
    return " OR ".join(predicates) or "false"
