"""Rank-based hypothesis tests: Spearman, Kruskal-Wallis and Mann-Whitney.

Each test excludes rows with missing values in its own inputs, averages tied ranks, and returns
null where its statistic is undefined. Ranks are centered on 0 to avoid catastrophic cancellation
in sums over billions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from parcelworks.functions.sqltext import as_double, quoted
from parcelworks.functions.tails import (
    ALTERNATIVES,
    chi_squared_upper_tail,
    normal_upper_tail,
    student_t_two_sided_p_value,
    p_value_for_alternative,
)
from parcelworks.operators.columns import get_float_columns
from parcelworks.operators.ranks import rank_series
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import cached, materialize

COMPARISONS = ("all", "rest")


class RankedTarget:
    """Rank sums of a target column for each level of several factors.

    The target is sorted once, regardless of the number of factors. Both tests reuse the rank sums.
    """

    def __init__(self, df: DataFrame, target: str, factors: Sequence[str]):
        self._spark = df.sparkSession
        self._numbers = {
            factor: factor_id for factor_id, factor in enumerate(dict.fromkeys(factors))
        }
        factor_ids = list(self._numbers.values())
        float_columns = set(get_float_columns(df))
        values_df = df.selectExpr(
            "0 AS _series",
            f"{as_double(target)} AS _value",
            *(
                f"{as_double(factor) if factor in float_columns else quoted(factor)} AS level{factor_id}"
                for factor, factor_id in self._numbers.items()
            ),
        ).filter("_value IS NOT NULL")

        # Unpivot to one row per factor. Separate level columns preserve each factor's data type.
        levels = [f"level{factor_id}" for factor_id in factor_ids]
        stack_args = ", ".join(
            ", ".join(
                [
                    str(i),
                    f"rank{i}",
                    *(levels[j] if j == i else "NULL" for j in factor_ids),
                ]
            )
            for i in factor_ids
        )
        weights = {
            f"rank{factor_id}": f"IF(level{factor_id} IS NULL, 0, 1)"
            for factor_id in factor_ids
        }
        with cached(values_df):
            self._sums = materialize(
                rank_series(values_df, weights, centered=True)
                .selectExpr(
                    f"stack({len(factor_ids)}, {stack_args}) AS (factor, rank, {', '.join(levels)})"
                )
                .filter(" OR ".join(f"{level} IS NOT NULL" for level in levels))
                .groupBy("factor", *levels)
                .agg(
                    expr("count(*) AS size"),
                    expr("sum(rank) AS rank_sum"),
                    expr("sum(rank * rank) AS rank_squares"),
                )
            )

    def kruskal_wallis(self, factors: Sequence[str]) -> DataFrame:
        """Test whether the target differs across the levels of each factor."""
        # The ratio of between-group to total rank variance already includes the tie correction.
        variance_ratio = (
            "try_divide(sum(rank_sum * rank_sum / size), sum(rank_squares))"
        )
        stats_df = (
            self._sums_of(factors)
            .groupBy("factor")
            .agg(
                expr("count(*) AS num_groups"),
                expr("sum(size) AS n"),
                expr(
                    f"IF(count(*) > 1, (sum(size) - 1) * {variance_ratio}, NULL) AS h_statistic"
                ),
            )
        )
        return self._named(stats_df, factors).selectExpr(
            "name AS group_column",
            "coalesce(num_groups, 0) AS num_groups",
            "coalesce(n, 0) AS n",
            "h_statistic",
            f"{chi_squared_upper_tail('h_statistic', 'num_groups - 1')} AS p_value",
        )

    def spearman(
        self, factors: Sequence[str], alternatives: Sequence[str] = ("two-sided",)
    ) -> DataFrame:
        """Test for a monotonic association between the target and each numeric factor."""
        alternatives_sql = _explode_choices_sql(
            alternatives, ALTERNATIVES, "alternative"
        )
        levels = ", ".join(
            f"double(level{self._numbers[factor]})" for factor in factors
        )
        values_df = self._sums_of(factors).selectExpr(
            "factor AS _series",
            f"coalesce({levels}) AS _value",
            "size",
            "rank_sum",
            "rank_squares",
        )
        r = "try_divide(sum(rank * rank_sum), sqrt(sum(size * rank * rank) * sum(rank_squares)))"
        stats_df = (
            rank_series(values_df, {"rank": "size"}, centered=True)
            .groupBy(expr("_series AS factor"))
            .agg(expr("sum(size) AS n"), expr(f"IF(sum(size) > 2, {r}, NULL) AS r"))
            .selectExpr("factor", "n", "IF(abs(r) > 1, sign(r), r) AS r")
        )
        t = "r * IF(abs(r) = 1, double('inf'), sqrt((n - 2) / ((1 - r) * (1 + r))))"
        return (
            self._named(stats_df, factors)
            .selectExpr("*", f"{t} AS t")
            .selectExpr(
                "*", f"{student_t_two_sided_p_value('t', 'n - 2')} AS two_tails"
            )
            .selectExpr("*", alternatives_sql)
            .selectExpr(
                "name AS variable",
                "alternative",
                "coalesce(n, 0) AS n",
                "r",
                f"{p_value_for_alternative('two_tails', 'r', 'alternative')} AS p_value",
            )
        )

    def _sums_of(self, factors: Sequence[str]) -> DataFrame:
        return self._sums.filter(
            col("factor").isin([self._numbers[name] for name in factors])
        )

    def _named(self, stats_df: DataFrame, factors: Sequence[str]) -> DataFrame:
        """Left-join the statistics onto the factor names, so factors without values still get a row."""
        rows = [(self._numbers[factor], factor) for factor in factors]
        return create_local_df(self._spark, rows, "factor int, name string").join(
            stats_df, "factor", "left"
        )


def spearman(
    df: DataFrame,
    target: str,
    variables: Sequence[str],
    alternatives: Sequence[str] = ("two-sided",),
) -> DataFrame:
    """Compute Spearman's ``r`` between ``target`` and each variable, with a p-value per alternative."""
    return RankedTarget(df, target, variables).spearman(variables, alternatives)


def kruskal_wallis(
    df: DataFrame, target: str, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the tie-corrected H statistic of ``target`` for each group column, of any cardinality."""
    return RankedTarget(df, target, group_columns).kruskal_wallis(group_columns)


def mann_whitney(
    df: DataFrame,
    target: str,
    flags: Sequence[str],
    comparisons: Sequence[str] = ("all",),
    alternatives: Sequence[str] = ("two-sided",),
) -> DataFrame:
    """Compare ``target`` in the rows where a boolean flag is true against ``all`` rows or the ``rest``.

    ``u_statistic`` counts the pairs in which the flagged value is greater, with ties counted as 0.5.
    The p-value uses the normal approximation with tie and continuity corrections.
    """
    comparisons_sql = _explode_choices_sql(comparisons, COMPARISONS, "against")
    alternatives_sql = _explode_choices_sql(alternatives, ALTERNATIVES, "alternative")
    flag_counts_sql = ", ".join(f"count_if({quoted(flag)})" for flag in flags)
    values_df = materialize(
        df.selectExpr(
            "0 AS _series", f"{as_double(target)} AS _value", *map(quoted, flags)
        )
        .filter("_value IS NOT NULL")
        .groupBy("_series", "_value")
        .agg(expr("count(*) AS size"), expr(f"array({flag_counts_sql}) AS flagged"))
    )
    sums_df = (
        rank_series(values_df, {"rank": "size"}, centered=True)
        .selectExpr("size", "rank", "posexplode(flagged) AS (number, flagged)")
        .groupBy("number")
        .agg(
            expr("count(*) AS num_values"),
            expr("sum(size) AS n"),
            expr("sum(flagged) AS n1"),
            # When comparing against all rows, pairs of flagged rows add equally to U and its mean.
            expr("sum(flagged * rank) AS u_above_mean"),
            expr("sum(pow(size, 3) - size) AS ties_rest"),
            expr("sum(pow(size + flagged, 3) - size - flagged) AS ties_all"),
        )
    )
    samples_df = (
        create_local_df(df.sparkSession, enumerate(flags), "number int, flag string")
        .join(sums_df, "number", "left")
        .fillna(0)
        .selectExpr("*", comparisons_sql)
        .selectExpr(
            "*",
            "IF(against = 'all', n, n - n1) AS n2",
            "double(IF(against = 'all', n + n1, n)) AS pooled",
            "IF(against = 'all', ties_all, ties_rest) AS ties",
            alternatives_sql,
        )
    )
    is_defined = "n1 > 0 AND n2 > 0 AND num_values > 1"
    sigma = "sqrt(n1 / 12 * n2 * (pooled + 1 - ties / (pooled * (pooled - 1))))"
    u_deviation = (
        "CASE alternative WHEN 'greater' THEN u_above_mean WHEN 'less' THEN -u_above_mean"
        " ELSE abs(u_above_mean) END"
    )
    return (
        samples_df.selectExpr(
            "*", f"IF({is_defined}, ({u_deviation} - 0.5D) / {sigma}, NULL) AS z"
        )
        .selectExpr(
            "*",
            f"IF(alternative = 'two-sided', 2, 1) * {normal_upper_tail('z')} AS tails",
        )
        .selectExpr(
            "flag",
            "against",
            "alternative",
            "n1",
            "n2",
            f"IF({is_defined}, n1 / 2 * n2 + u_above_mean, NULL) AS u_statistic",
            "IF(tails > 1, 1, tails) AS p_value",
        )
    )


def _explode_choices_sql(
    choices: Sequence[str], allowed: Sequence[str], name: str
) -> str:
    """Validate ``choices`` against ``allowed`` and return SQL that explodes them into rows."""
    if not choices or not set(choices) <= set(allowed):
        raise ValueError(f"Choose {name} from {list(allowed)}, got {list(choices)}")
    return f"explode(array({', '.join(map(repr, choices))})) AS {name}"
