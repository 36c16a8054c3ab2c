"""Feature scalers that are fitted on one DataFrame and can be applied to any other.

Missing values are ignored during fitting and preserved on transform. Booleans are cast to 0 and 1.
Columns with zero scale are only centered, and all-null columns become null. Values are not clipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelworks.functions.sqltext import as_double, double_literal, quoted
from parcelworks.operators.columns import get_numeric_columns, require_columns
from parcelworks.operators.quantiles import compute_quantiles
from parcelworks.operators.summaries import compute_column_statistics

SCALED_SUFFIX = "_s"


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters: the center to subtract and the scale to divide by, per column."""

    scales: Mapping[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame, suffix: str = SCALED_SUFFIX) -> DataFrame:
        """Replace each fitted column with a scaled ``<column><suffix>``, preserving column order."""
        require_columns(df, self.scales)
        return df.selectExpr(
            *(
                (
                    f"{self._scaled(name)} AS {quoted(name + suffix)}"
                    if name in self.scales
                    else quoted(name)
                )
                for name in df.columns
            )
        )

    def _scaled(self, name: str) -> str:
        center, scale = self.scales[name]
        return f"({as_double(name)} - {double_literal(center)}) / {double_literal(scale or 1.0)}"


def fit_minmax(df: DataFrame, columns: Sequence[str] | None = None) -> Scaler:
    """Fit a scaler that maps each column's minimum to 0 and its maximum to 1."""
    stats = compute_column_statistics(df, _resolve_columns(df, columns), ["min", "max"])
    return Scaler(
        {name: (low, _width(low, high)) for name, (low, high) in stats.items()}
    )


def fit_standard(df: DataFrame, columns: Sequence[str] | None = None) -> Scaler:
    """Fit a scaler that standardizes each column to mean 0 and population standard deviation 1."""
    stats = compute_column_statistics(
        df, _resolve_columns(df, columns), ["min", "max", "avg", "stddev_pop"]
    )
    # Detect constant columns with min == max, since rounding error can give them a nonzero stddev.
    return Scaler(
        {
            name: (low, 0.0) if low == high else (mean, stddev)
            for name, (low, high, mean, stddev) in stats.items()
        }
    )


def fit_robust(df: DataFrame, columns: Sequence[str] | None = None) -> Scaler:
    """Fit a scaler that gives each column median 0 and IQR 1, using exact quartiles."""
    scales = {}
    for name, quartiles in compute_quantiles(
        df, _resolve_columns(df, columns), (0.25, 0.5, 0.75)
    ).items():
        q1, median, q3 = quartiles.values
        scales[name] = (median, _width(q1, q3))
    return Scaler(scales)


def _resolve_columns(df: DataFrame, columns: Sequence[str] | None) -> Sequence[str]:
    return get_numeric_columns(df, include_boolean=True) if columns is None else columns


def _width(low: float | None, high: float | None) -> float | None:
    return None if low is None else high - low
