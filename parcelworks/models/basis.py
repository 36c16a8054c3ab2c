"""The scaled feature basis used to fit and store polynomial models.

With min-max scaling, a single outlier compresses a feature's other values into a narrow range where
their powers are numerically indistinguishable. Polynomials therefore use robust scaling: subtract
the median and divide by the interquartile range. The scaled terms span the same function space.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from parcelworks.operators.polynomial import Monomial
from parcelworks.operators.quantiles import compute_quantiles

# Maps each feature to the centre to subtract and the scale to divide by. Unlisted features are unscaled.
Basis = Mapping[str, tuple[float, float]]

IDENTITY_SCALING = (0.0, 1.0)

_QUANTILE_PROBABILITIES = (0.0, 0.02, 0.25, 0.5, 0.75, 0.98, 1.0)
_QUANTILE_RELATIVE_ERROR = 0.01


def fit_robust_basis(df: DataFrame, features: Sequence[str]) -> Basis:
    """Fit a basis from approximate quantiles. Binary features are not scaled, so their powers stay equal."""
    basis = {}
    for name, quantiles in compute_quantiles(
        df, features, _QUANTILE_PROBABILITIES, _QUANTILE_RELATIVE_ERROR
    ).items():
        if quantiles.count and not set(quantiles.values) <= {0, 1}:
            quantile_ranges = (
                quantiles.values[-1 - i] - quantiles.values[i] for i in (2, 1, 0)
            )
            basis[name] = (
                float(quantiles.values[3]),
                float(next(filter(None, quantile_ranges), 1.0)),
            )
    return basis


def change_of_basis_matrix(terms: Sequence[Monomial], basis: Basis) -> np.ndarray:
    """Return the matrix that maps the weights of ``terms`` in ``basis`` to weights on unscaled features.

    ``terms`` must start with the constant, and each term must come after all of its divisors.
    """
    term_indices = {term: i for i, term in enumerate(terms)}
    degree = max(map(len, terms))
    lower_degree_indices = [term_indices[term] for term in terms if len(term) < degree]
    product_indices = {
        term[0]: [
            term_indices[tuple(sorted(terms[i] + term))] for i in lower_degree_indices
        ]
        for term in terms
        if len(term) == 1
    }
    expansions = np.zeros((len(terms), len(terms)))
    expansions[0, 0] = 1
    for i, term in enumerate(terms[1:], 1):
        centre, scale = basis.get(term[-1], IDENTITY_SCALING)
        scaled_prefix = expansions[term_indices[term[:-1]]] / scale
        expansions[i] = -centre * scaled_prefix
        expansions[i, product_indices[term[-1]]] += scaled_prefix[lower_degree_indices]
    return expansions.T
