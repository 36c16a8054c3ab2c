"""Outlier detection using interquartile range (IQR) fences or quantile-based tail cutoffs.

Fences keep missing values and values equal to a bound. Tail cutoffs drop both.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, count_if, expr

from parcelworks.functions.sqltext import (
    as_double,
    double_literal,
    quoted,
    sql_string_literal,
)
from parcelworks.operators.columns import drop_by_suffix, get_numeric_columns
from parcelworks.operators.quantiles import compute_quantiles
from parcelworks.sources.literal import create_local_df

_log = logging.getLogger(__name__)

FLAG_SUFFIX = "_outliers"


@dataclass(frozen=True)
class IqrFence:
    """A column's quartiles and the bounds beyond which a value is an outlier."""

    count: int
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def is_low(self, name: str) -> str:
        """Return a SQL predicate for column ``name`` strictly below the lower fence; never null."""
        return f"coalesce({as_double(name)} < {double_literal(self.lower)}, false)"

    def is_high(self, name: str) -> str:
        """Return a SQL predicate for column ``name`` strictly above the upper fence; never null."""
        return f"coalesce({as_double(name)} > {double_literal(self.upper)}, false)"

    def is_outlier(self, name: str) -> str:
        """Return a SQL predicate for column ``name`` outside either fence."""
        return f"({self.is_low(name)} OR {self.is_high(name)})"


@dataclass(frozen=True)
class TailQuantiles:
    """The quantile levels at which to trim a column. None disables trimming on that side."""

    column: str
    lower: float | None = None
    upper: float | None = None


@dataclass(frozen=True)
class TailCutoff:
    """The cutoff values fitted for `TailQuantiles`. They are None if the column had no values."""

    levels: TailQuantiles
    lower: float | None
    upper: float | None

    @property
    def keeps(self) -> str:
        """The SQL predicate for rows within the cutoffs; a null result counts as false."""
        column_sql = quoted(self.levels.column)
        # NaN sorts above infinity, so it fails either form of the upper-bound check.
        if self.levels.upper is None:
            predicates = [f"{column_sql} <= {double_literal(math.inf)}"]
        else:
            predicates = [f"{column_sql} < {double_literal(self.upper)}"]
        if self.levels.lower is not None:
            predicates.append(f"{column_sql} > {double_literal(self.lower)}")
        return " AND ".join(predicates)


def fit_fences(
    df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5
) -> dict[str, IqrFence]:
    """Compute fences ``k`` IQRs beyond the exact quartiles of ``columns`` (default: all numeric)."""
    fences = {}
    names = get_numeric_columns(df) if columns is None else columns
    for name, quartiles in compute_quantiles(df, names, (0.25, 0.75)).items():
        q1, q3 = quartiles.values
        bounds = (q1 - k * (q3 - q1), q3 + k * (q3 - q1)) if quartiles.count else ()
        fences[name] = IqrFence(quartiles.count, q1, q3, *bounds)
    return fences


def within_fences(fences: Mapping[str, IqrFence]) -> Column:
    """Return a predicate for rows with no outliers in the columns of ``fences``."""
    predicates = [f"NOT {fence.is_outlier(name)}" for name, fence in fences.items()]
    return expr(" AND ".join(predicates) or "true")


def with_outlier_flags(df: DataFrame, fences: Mapping[str, IqrFence]) -> DataFrame:
    """Add a boolean ``<column>_outliers`` flag for each column in ``fences``."""
    flags = [
        f"{fence.is_outlier(name)} AS {quoted(name + FLAG_SUFFIX)}"
        for name, fence in fences.items()
    ]
    return df.selectExpr("*", *flags)


def split_outliers(
    df: DataFrame, fences: Mapping[str, IqrFence]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into inliers and outliers. Flag columns are dropped from both results.

    Outlier rows list their out-of-bounds columns in ``low_measures`` and ``high_measures``.
    """
    flagged_df = with_outlier_flags(drop_by_suffix(df, FLAG_SUFFIX), fences)
    is_flagged = expr(
        " OR ".join(quoted(name + FLAG_SUFFIX) for name in fences) or "false"
    )
    reasons = {}
    for side, is_outside in (
        ("low_measures", IqrFence.is_low),
        ("high_measures", IqrFence.is_high),
    ):
        exprs = (
            f"IF({is_outside(fences[name], name)}, {sql_string_literal(name)}, NULL)"
            for name in sorted(fences)
        )
        reasons[side] = array_compact(array(*map(expr, exprs)).cast("array<string>"))
    splits = flagged_df.filter(~is_flagged), flagged_df.filter(is_flagged).withColumns(
        reasons
    )
    return tuple(drop_by_suffix(split_df, FLAG_SUFFIX) for split_df in splits)


def trim_to_fences(
    df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5
) -> DataFrame:
    """Drop the rows that are outliers in any column. All fences are fitted on the untrimmed input."""
    return df.filter(within_fences(fit_fences(df, columns, k)))


def build_fence_report(df: DataFrame, fences: Mapping[str, IqrFence]) -> DataFrame:
    """Return one row per column with its fences and its low and high outlier counts."""
    count_exprs = (
        f"array(count_if({fence.is_low(name)}), count_if({fence.is_high(name)}))"
        for name, fence in fences.items()
    )
    rows = [
        (
            name,
            fence.count,
            fence.q1,
            fence.q3,
            fence.lower,
            fence.upper,
            *outlier_counts,
        )
        for (name, fence), outlier_counts in zip(
            fences.items(), df.selectExpr(*count_exprs).first()
        )
    ]
    schema = (
        "column_name string, n bigint, q1 double, q3 double,"
        " lower_fence double, upper_fence double, num_low bigint, num_high bigint"
    )
    return create_local_df(df.sparkSession, rows, schema)


def fit_tail_cutoffs(
    df: DataFrame, stages: Sequence[TailQuantiles], rank_error: float = 0.0
) -> list[TailCutoff]:
    """Fit each stage's cutoffs on the rows retained by the preceding stages.

    The quantiles are exact unless ``rank_error`` is positive.
    """
    cutoffs: list[TailCutoff] = []
    for stage in stages:
        levels = [level for level in (stage.lower, stage.upper) if level is not None]
        quantiles = compute_quantiles(
            df.filter(within_cutoffs(cutoffs)), [stage.column], levels, rank_error
        )
        bounds = dict(zip(levels, quantiles[stage.column].values))
        cutoffs.append(
            TailCutoff(stage, bounds.get(stage.lower), bounds.get(stage.upper))
        )
        _log.info(
            "Cutting %s at %s", stage.column, " and ".join(map(str, bounds.values()))
        )
    return cutoffs


def within_cutoffs(cutoffs: Sequence[TailCutoff]) -> Column:
    """Return a predicate for rows within all ``cutoffs``."""
    return expr(" AND ".join(cutoff.keeps for cutoff in cutoffs) or "true")


def trim_tails(
    df: DataFrame, stages: Sequence[TailQuantiles], rank_error: float = 0.0
) -> DataFrame:
    """Trim the tails of several columns sequentially."""
    return df.filter(within_cutoffs(fit_tail_cutoffs(df, stages, rank_error)))


def build_tail_cutoff_report(df: DataFrame, cutoffs: Sequence[TailCutoff]) -> DataFrame:
    """Return one row per stage with its cutoffs and exact input and output row counts."""
    row_counts = df.select(
        *(count_if(within_cutoffs(cutoffs[:i])) for i in range(len(cutoffs) + 1))
    ).first()
    rows = [
        (
            stage,
            cutoff.levels.column,
            cutoff.lower,
            cutoff.upper,
            row_counts[stage - 1],
            row_counts[stage],
        )
        for stage, cutoff in enumerate(cutoffs, 1)
    ]
    schema = (
        "stage int, column_name string, lower_cut double, upper_cut double,"
        " rows_in bigint, rows_out bigint"
    )
    return create_local_df(df.sparkSession, rows, schema)
