"""Root mean squared error (RMSE) and R-squared.

R-squared compares the mean squared error with the variance of the labels being evaluated, so it can
be negative. If those labels are constant, it is 1 for perfect predictions and 0 otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import as_double, column, quoted

RMSE_DIGITS = 2
R2_DIGITS = 4

# Errors this small relative to the label come from floating-point rounding, not from the model.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Score:
    """Regression metrics over ``n`` rows. The metrics are None if there are no rows or no model."""

    n: int = 0
    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def from_squares(
        cls, n: int, ss_residual: float, ss_total: float, constant_label: float | None
    ) -> Score:
        """Compute a score from the residual and total sums of squares.

        ``constant_label`` is the label shared by all rows, or None if the labels vary.
        """
        rmse = math.sqrt(ss_residual / n)
        if constant_label is not None:
            return cls(
                n, rmse, float(rmse <= _ROUNDING_TOLERANCE * abs(constant_label))
            )
        return cls(n, rmse, float(1 - ss_residual / ss_total))

    def rounded(self) -> Score:
        """Round half to even for reporting: RMSE to 2 decimal places and R-squared to 4."""
        if self.rmse is None:
            return self
        return Score(self.n, round(self.rmse, RMSE_DIGITS), round(self.r2, R2_DIGITS))


def score_predictions(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``r2`` per group, ignoring rows with a missing label or prediction."""
    group_keys = [quoted(name) for name in by]
    stats_df = (
        df.selectExpr(
            *group_keys,
            f"{as_double(label_col)} AS _y",
            f"{as_double(prediction_col)} AS _estimate",
        )
        .filter("_y IS NOT NULL AND _estimate IS NOT NULL")
        .groupBy(*map(column, by))
        .agg(
            expr("count(*) AS n"),
            expr("avg((_y - _estimate) * (_y - _estimate)) AS _mse"),
            expr("IF(min(_y) = max(_y), 0, var_pop(_y)) AS _variance"),
        )
    )
    rmse = "sqrt(_mse)"
    r2 = "IF(_variance = 0, double(_mse = 0), 1 - _mse / _variance)"
    if rounded:
        rmse = f"bround({rmse}, {RMSE_DIGITS})"
        r2 = f"bround({r2}, {R2_DIGITS})"
    return stats_df.selectExpr(*group_keys, "n", f"{rmse} AS rmse", f"{r2} AS r2")
