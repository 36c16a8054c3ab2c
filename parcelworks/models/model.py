"""Fitted models and their predictions as Spark columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, expr

from parcelworks.functions.sqltext import as_double, double_literal
from parcelworks.models.basis import Basis, change_of_basis_matrix
from parcelworks.operators.polynomial import Monomial

# More terms generate a method too large for the JVM to compile, and NumPy is then several times faster.
_MAX_TERMS_IN_SQL = 30


@dataclass(frozen=True)
class Model:
    """An intercept plus weighted monomials, exponentiated if the model has a log link.

    The monomials are evaluated on features scaled by ``basis``.
    """

    intercept: float
    weights: Mapping[Monomial, float]
    log_link: bool = False
    basis: Basis = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """The sorted names of the model's input columns."""
        return sorted({feature for term in self.weights for feature in term})

    def prediction(self) -> Column:
        """Return the prediction column, which is null where any feature is missing."""
        linear_predictor = (
            self._sum_in_sql()
            if len(self.weights) <= _MAX_TERMS_IN_SQL
            else self._sum_in_arrow()
        )
        return exp(linear_predictor) if self.log_link else linear_predictor

    def plain_weights(self) -> dict[Monomial, float]:
        """Return the intercept and weights on the unscaled features, for interpretation rather than prediction."""
        terms = [(), *self.weights]
        return dict(
            zip(
                terms,
                (
                    change_of_basis_matrix(terms, self.basis)
                    @ [self.intercept, *self.weights.values()]
                ).tolist(),
            )
        )

    def _variable(self, feature: str) -> str:
        if feature not in self.basis:
            return as_double(feature)
        centre, scale = map(double_literal, self.basis[feature])
        return f"(({as_double(feature)} - {centre}) / {scale})"

    def _sum_in_sql(self) -> Column:
        products = [
            " * ".join([double_literal(weight), *map(self._variable, term)])
            for term, weight in self.weights.items()
        ]
        return expr(" + ".join([double_literal(self.intercept), *products]))

    def _sum_in_arrow(self) -> Column:
        features = self.features
        weights = {(): self.intercept, **self.weights}

        def evaluate_polynomial(*columns: pa.Array) -> pa.Array:
            values = [column.to_numpy(zero_copy_only=False) for column in columns]
            return pa.array(
                _evaluate_horner(weights, dict(zip(features, values))), from_pandas=True
            )

        return arrow_udf(evaluate_polynomial, "double")(
            *(expr(self._variable(name)) for name in features)
        )


def _evaluate_horner(
    weights: Mapping[Monomial, float], values: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Evaluate a polynomial with Horner's method, factoring out the first feature of each term."""
    weights_by_first_feature: dict[str, dict[Monomial, float]] = {}
    for term, weight in weights.items():
        if term:
            weights_by_first_feature.setdefault(term[0], {})[term[1:]] = weight
    products = (
        values[feature] * _evaluate_horner(quotient, values)
        for feature, quotient in weights_by_first_feature.items()
    )
    return sum(products, weights.get((), 0.0))
