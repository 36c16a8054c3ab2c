"""Polynomial feature expansion for numeric columns."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelworks.functions.sqltext import as_double, quoted

# The columns that are multiplied together. The empty monomial is the constant 1.
Monomial = tuple[str, ...]


def generate_monomials(columns: Sequence[str], degree: int) -> list[Monomial]:
    """Return all monomials up to ``degree``, lowest first: 1, a, b, a^2, a*b, b^2 for two columns."""
    if degree < 0:
        raise ValueError(f"The degree cannot be negative, got {degree}")
    return [
        monomial
        for power in range(degree + 1)
        for monomial in itertools.combinations_with_replacement(columns, power)
    ]


def with_polynomial_terms(
    df: DataFrame, columns: Sequence[str], degree: int, name: str = "terms"
) -> DataFrame:
    """Add an array of the evaluated `generate_monomials` terms, or null if any input is missing."""
    products = ", ".join(
        " * ".join(map(as_double, monomial)) or "1D"
        for monomial in generate_monomials(columns, degree)
    )
    all_non_null = (
        " AND ".join(
            f"{as_double(input_column)} IS NOT NULL" for input_column in columns
        )
        or "true"
    )
    return df.selectExpr(
        "*", f"IF({all_non_null}, array({products}), NULL) AS {quoted(name)}"
    )
