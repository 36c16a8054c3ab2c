"""One-sample t-tests of each group against the overall mean, computed from mergeable moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import as_double, column, quoted
from parcelworks.functions.tails import student_t_two_sided_p_value
from parcelworks.operators.summaries import with_overall_mean
from parcelworks.sources.scratch import materialize


def group_t_tests(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run a two-sided t-test of each group's mean ``value_col`` against the overall mean.

    Returns the group column, ``n``, ``mean``, ``overall_mean``, ``t_test_t`` and ``t_test_p``.
    The last two are null for groups with zero variance, and no multiple-testing correction is
    applied. Rows with a null group key count toward the overall mean but are not tested.
    """
    moments_df = materialize(compute_group_moments(df, group_col, value_col))
    return t_tests_from_moments(moments_df, group_col).drop("squares", "low", "high")


def compute_group_moments(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the t-test inputs per group: count, mean, centered sum of squares, min and max."""
    return (
        df.selectExpr(quoted(group_col), f"{as_double(value_col)} AS _value")
        .filter("_value IS NOT NULL")
        .groupBy(column(group_col))
        .agg(
            expr("count(*) AS n"),
            expr("avg(_value) AS mean"),
            expr("var_pop(_value) * count(*) AS squares"),
            expr("min(_value) AS low"),
            expr("max(_value) AS high"),
        )
    )


def merge_moments(left_df: DataFrame, right_df: DataFrame, group_col: str) -> DataFrame:
    """Merge two `compute_group_moments` results into the moments of the combined data."""
    between_sum_of_squares = "pow(max(mean) - min(mean), 2) * min(n) * max(n) / sum(n)"
    return (
        left_df.unionByName(right_df)
        .groupBy(column(group_col))
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * mean) / sum(n) AS mean"),
            expr(f"sum(squares) + {between_sum_of_squares} AS squares"),
            expr("min(low) AS low"),
            expr("max(high) AS high"),
        )
    )


def t_tests_from_moments(moments_df: DataFrame, group_col: str) -> DataFrame:
    """Add the `group_t_tests` columns to a materialized `compute_group_moments` result."""
    standard_error = "sqrt(squares / (n - 1) / n)"
    return (
        with_overall_mean(moments_df, "mean", "n")
        .filter(f"{quoted(group_col)} IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(low < high, try_divide(mean - overall_mean, {standard_error}), NULL) AS t_test_t",
        )
        .selectExpr(
            "*", f"{student_t_two_sided_p_value('t_test_t', 'n - 1')} AS t_test_p"
        )
    )
