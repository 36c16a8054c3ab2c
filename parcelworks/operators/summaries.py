"""Table-level statistics, either collected to the driver for fitting or added to every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import quoted
from parcelworks.operators.value_index import stack_series


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], agg_functions: Sequence[str]
) -> dict[str, tuple[float | None, ...]]:
    """Apply SQL aggregate functions to the non-null values of each column, in a single pass.

    The columns are unpivoted first, so the generated code does not grow with the column count.
    """
    if not columns:
        return {}
    aggregates = [expr(f"{function}(_value)") for function in agg_functions]
    rows = stack_series(df, columns).groupBy("_series").agg(*aggregates).collect()
    stats_by_series = {series: tuple(statistics) for series, *statistics in rows}
    return {
        name: stats_by_series.get(series, (None,) * len(agg_functions))
        for series, name in enumerate(columns)
    }


def with_overall_mean(group_stats_df: DataFrame, mean: str, size: str) -> DataFrame:
    """Add ``overall_mean``, the size-weighted mean, to a DataFrame of group means and sizes.

    The input is scanned twice, so it should be materialized first.
    """
    weighted_mean_expr = f"sum({quoted(mean)} * {quoted(size)}) / sum({quoted(size)})"
    return group_stats_df.withColumn(
        "overall_mean", group_stats_df.selectExpr(weighted_mean_expr).scalar()
    )
