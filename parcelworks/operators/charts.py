"""Aggregations for charts. Values are binned, so output size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import (
    as_double,
    column,
    double_array,
    double_literal,
    quoted,
)
from parcelworks.operators.summaries import compute_column_statistics
from parcelworks.operators.value_index import stack_series
from parcelworks.sources.literal import create_local_df

DEFAULT_BINS = 20

# Maps column names to (min, max). Both are None for a column with no values.
ColumnBounds = Mapping[str, Sequence[float | None]]


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins, indexed from 0. The last bin includes its upper edge."""

    low: float
    high: float
    count: int

    def edge(self, index: int) -> float:
        """Return the lower edge of a bin."""
        return self.low + index * (self.high - self.low) / self.count

    def number_of(self, name: str) -> str:
        """Return a SQL expression for the bin index of column ``name``, null for a missing value."""
        low = double_literal(self.low)
        width = double_literal(self.high - self.low)
        return _bin_index_sql(as_double(name), low, width, self.count)


def fit_bins(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = DEFAULT_BINS,
    ends: ColumnBounds | None = None,
) -> dict[str, Bins]:
    """Fit bins from min to max for each non-empty column. A constant column gets a total range of 1.

    Columns with precomputed bounds for ``df`` in ``ends`` are not scanned.
    """
    if num_bins < 1:
        raise ValueError(f"There must be at least one bin, got {num_bins}")
    bounds = {name: pair for name, pair in (ends or {}).items() if name in columns}
    bounds |= compute_column_statistics(
        df, [name for name in columns if name not in bounds], ["min", "max"]
    )
    return {
        name: (
            Bins(low, high, num_bins)
            if low < high
            else Bins(low - 0.5, high + 0.5, num_bins)
        )
        for name, (low, high) in bounds.items()
        if low is not None
    }


def build_bin_exprs(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = DEFAULT_BINS,
    ends: ColumnBounds | None = None,
) -> list[str]:
    """Fit ``num_bins`` bins on ``df`` and return a SQL expression for each column's bin index."""
    fitted_bins = fit_bins(df, columns, num_bins, ends)
    return [
        fitted_bins[name].number_of(name) if name in fitted_bins else "int(NULL)"
        for name in columns
    ]


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram for each non-empty column, including empty bins."""
    fitted_bins = fit_bins(df, columns, num_bins)
    all_bins = create_local_df(
        df.sparkSession,
        [
            (series, name, bin_index, bins.edge(bin_index), bins.edge(bin_index + 1))
            for series, (name, bins) in enumerate(fitted_bins.items())
            for bin_index in range(num_bins)
        ],
        "_series int, column_name string, bin int, bin_low double, bin_high double",
    )
    if not fitted_bins:
        return all_bins.selectExpr("* EXCEPT (_series)", "0L AS num_rows")
    lows = double_array(bins.low for bins in fitted_bins.values())
    widths = double_array(bins.high - bins.low for bins in fitted_bins.values())
    bin_index = _bin_index_sql(
        "_value", f"{lows}[_series]", f"{widths}[_series]", num_bins
    )
    bin_counts = (
        stack_series(df, list(fitted_bins))
        .groupBy("_series", expr(f"{bin_index} AS bin"))
        .count()
    )
    return all_bins.join(bin_counts, ["_series", "bin"], "left").selectExpr(
        "column_name", "bin", "bin_low", "bin_high", "coalesce(count, 0) AS num_rows"
    )


def compute_pair_density(
    df: DataFrame,
    target: str,
    variables: Sequence[str],
    num_bins: int = DEFAULT_BINS,
    ends: ColumnBounds | None = None,
) -> DataFrame:
    """Compute a 2D histogram of ``target`` against each variable for scatter charts, omitting empty cells."""
    target_bin, *variable_bins = build_bin_exprs(
        df, [target, *variables], num_bins, ends
    )
    names = [quoted(name) for name in variables]
    return (
        df.selectExpr(
            f"{target_bin} AS target_bin", *map("{} AS {}".format, variable_bins, names)
        )
        .unpivot("target_bin", names, "variable", "variable_bin")
        .dropna()
        .groupBy("variable", "variable_bin", "target_bin")
        .agg(F.count("*").alias("num_rows"))
    )


def compute_category_distribution(
    df: DataFrame,
    category: str,
    value: str,
    num_bins: int = DEFAULT_BINS,
    ends: ColumnBounds | None = None,
) -> DataFrame:
    """Compute the distribution of ``value`` within each category, using the same bins for all categories."""
    (bin_index,) = build_bin_exprs(df, [value], num_bins, ends)
    return (
        df.selectExpr(quoted(category), f"{bin_index} AS bin")
        .filter("bin IS NOT NULL")
        .groupBy(column(category), "bin")
        .agg(F.count("*").alias("num_rows"))
        .selectExpr(
            "*",
            f"num_rows / sum(num_rows) OVER (PARTITION BY {quoted(category)}) AS share",
        )
    )


def group_by_grid_cell(
    df: DataFrame,
    latitude: str,
    longitude: str,
    cell_size: float,
    by: Sequence[str] = (),
) -> GroupedData:
    """Group rows that have coordinates by ``lat_cell`` and ``lon_cell``; ``cell_size`` is in coordinate units.

    A point on an edge belongs to the cell north or east of it.
    """
    size = double_literal(cell_size)
    return (
        df.selectExpr(
            "*",
            f"floor({as_double(latitude)} / {size}) AS lat_cell",
            f"floor({as_double(longitude)} / {size}) AS lon_cell",
        )
        .filter("lat_cell IS NOT NULL AND lon_cell IS NOT NULL")
        .groupBy(*map(column, by), "lat_cell", "lon_cell")
    )


def _bin_index_sql(value: str, low: str, width: str, num_bins: int) -> str:
    raw_index = f"floor(try_divide(({value} - {low}) * {num_bins}, {width}))"
    return f"IF({value} IS NULL, NULL, CAST(least({raw_index}, {num_bins - 1}) AS INT))"
