"""Least-squares linear regression for any number of groups in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import as_double, column, quoted
from parcelworks.operators.rank_tests import spearman


def fit_trend_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` per group and return ``n``, ``slope``, ``intercept`` and ``r2``.

    Rows missing either value are excluded. The fit is null for groups with a constant ``x``;
    otherwise, groups with a constant ``y`` have an ``r2`` of 1.
    """
    group_keys = [quoted(name) for name in by]
    moments_df = (
        df.selectExpr(*group_keys, f"{as_double(x)} AS _x", f"{as_double(y)} AS _y")
        .filter("_x IS NOT NULL AND _y IS NOT NULL")
        .groupBy(*map(column, by))
        .agg(
            expr("count(*) AS n"),
            expr("avg(_x) AS _mean_x"),
            expr("avg(_y) AS _mean_y"),
            expr("IF(min(_x) < max(_x), var_pop(_x), NULL) AS _var_x"),
            expr("IF(min(_y) < max(_y), var_pop(_y), 0) AS _var_y"),
            expr("IF(min(_y) < max(_y), covar_pop(_x, _y), 0) AS _covariance"),
        )
        .selectExpr("*", "try_divide(_covariance, _var_x) AS slope")
    )
    return moments_df.selectExpr(
        *group_keys,
        "n",
        "slope",
        "_mean_y - slope * _mean_x AS intercept",
        "CASE WHEN slope IS NULL THEN NULL WHEN _var_y = 0 THEN 1"
        " ELSE least(slope * _covariance / _var_y, 1) END AS r2",
    )


def trend_report(df: DataFrame, target: str, variables: Sequence[str]) -> DataFrame:
    """Return each variable's Spearman test against ``target`` and a linear fit on the raw values."""
    variable_columns = [quoted(name) for name in variables]
    unpivoted_df = df.selectExpr(
        f"{as_double(target)} AS _target",
        *(f"{as_double(name)} AS {quoted(name)}" for name in variables),
    ).unpivot("_target", variable_columns, "variable", "_value")
    trends_df = fit_trend_lines(unpivoted_df, "_value", "_target", by=["variable"])
    return (
        spearman(df, target, variables)
        .selectExpr("variable", "n", "r AS spearman_r", "p_value")
        .join(trends_df.select("variable", "slope", "intercept"), "variable", "left")
    )
