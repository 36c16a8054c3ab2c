"""Single-pass factorisation of the design matrix, shared by all least-squares and lasso models.

The pass computes the triangular factor R of the matrix [1, terms, label] by a distributed QR
factorisation (Demmel, Grigori, Hoemmen and Langou, 2012). R has only as many rows as there are terms,
but preserves the norm of every linear combination of the columns. It is therefore sufficient to
fit any subset of the terms and compute that fit's squared error. Unlike the normal equations, QR
does not square the condition number, which would make degree-4 polynomials numerically unstable.

Rows of very different magnitude are factored separately, so that small ones are not lost to rounding.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from parcelworks.models.basis import (
    IDENTITY_SCALING,
    Basis,
    change_of_basis_matrix,
    fit_robust_basis,
)
from parcelworks.models.metrics import Score
from parcelworks.models.model import Model
from parcelworks.models.solvers import lasso, least_squares, ridge
from parcelworks.models.spec import ModelSpec
from parcelworks.operators.polynomial import Monomial
from parcelworks.operators.reduction import reduce_blocks

_BATCH_ROWS = 1_000
_MAX_STRATIFY_FEATURES = 3
# Within a magnitude tier, the largest terms of any two rows differ by at most this factor.
_TIER_RATIO = 2.0**12


class _Stratum(NamedTuple):
    """Grouping key for rows of one split and tier whose features ``zeros`` are 0 and ``ones`` are 1.

    Within a stratum, most monomials are zero or duplicates and are not computed.
    That leaves 126 of the 330 terms of a degree-4 model with five continuous and two binary features.
    """

    set_number: int
    tier: int
    zeros: tuple[str, ...]
    ones: tuple[str, ...]

    def free_part(self, term: Monomial) -> Monomial:
        """Return ``term`` without the features that are fixed at 0 or 1."""
        return tuple(
            feature for feature in term if feature not in self.zeros + self.ones
        )

    def free_terms(self, terms: Sequence[Monomial]) -> list[Monomial]:
        """Remove the fixed features from ``terms`` and deduplicate the result."""
        return list(dict.fromkeys(map(self.free_part, terms)))


class _FactoredBlock(NamedTuple):
    """The row count, label range and R factor of a block of rows."""

    rows: int
    lowest_label: float
    highest_label: float
    factor: np.ndarray


_Strata = dict[_Stratum, _FactoredBlock]


@dataclass(frozen=True)
class Design:
    """The stacked R factors of one split's tiers. The first column is the constant and the last is the label."""

    places: dict[Monomial, int]
    basis: Basis
    factor: np.ndarray
    row_sizes: np.ndarray
    rows: int
    only_label: float | None

    def fit(self, spec: ModelSpec) -> Model:
        """Fit a model that has no log link."""
        terms = spec.terms
        if self.only_label is not None:
            return Model(self.only_label, dict.fromkeys(terms, 0.0))

        basis = {
            name: self.basis[name]
            for name in spec.features
            if name in self.basis and spec.degree > 1
        }
        columns = self._columns(terms, basis) / np.sqrt(self.rows)
        label = self.factor[:, -1] / np.sqrt(self.rows)
        if spec.alpha == 0:
            unscaling_matrix = change_of_basis_matrix([(), *terms], basis)[1:]
            intercept, *weights = least_squares(
                columns, label, self.row_sizes, unscaling_matrix
            )
        else:
            intercept_col = columns[:, 0]
            features = columns[:, 1:]
            solver = lasso if spec.family == "lasso" else ridge
            weights = solver(
                features - np.outer(intercept_col, intercept_col @ features),
                label - intercept_col * (intercept_col @ label),
                spec.alpha,
            )
            intercept = intercept_col @ (label - features @ weights)
        return Model(
            float(intercept), dict(zip(terms, map(float, weights))), basis=basis
        )

    def score(self, model: Model | None) -> Score:
        """Evaluate a model on this design's rows. It may have been fitted on any design from the same pass."""
        if model is None:
            return Score(self.rows)
        intercept_col = self.factor[:, 0] / np.sqrt(self.rows)
        label = self.factor[:, -1]
        residuals = label - self._columns(model.weights, model.basis)[:, 1:] @ list(
            model.weights.values()
        )
        bias = intercept_col @ residuals - model.intercept * np.sqrt(self.rows)
        centred_ss_residual, ss_total = (
            np.square(values - intercept_col * (intercept_col @ values)).sum()
            for values in (residuals, label)
        )
        return Score.from_squares(
            self.rows, bias**2 + centred_ss_residual, ss_total, self.only_label
        )

    def _columns(self, terms: Iterable[Monomial], basis: Basis) -> np.ndarray:
        """Return the factor's columns for the constant and ``terms``, unscaling features not in ``basis``."""
        columns = self.factor[:, [0, *(self.places[term] for term in terms)]]
        for i, (feature, *_) in enumerate(terms, 1):
            if feature in self.basis and feature not in basis:
                centre, scale = self.basis[feature]
                columns[:, i] = columns[:, i] * scale + columns[:, 0] * centre
        return columns


def factor_designs(
    samples_df: DataFrame, terms: Iterable[Monomial]
) -> dict[int, Design]:
    """Compute a design for each split of ``samples_df``, whose columns are split index, label and features.

    Polynomial terms are scaled by running `fit_robust_basis` on the first split, which costs an extra pass.
    """
    all_terms = sorted({(), *terms}, key=lambda term: (len(term), term))
    features = samples_df.columns[2:]
    basis = (
        fit_robust_basis(samples_df.filter(samples_df[0] == 0), features)
        if len(all_terms[-1]) > 1
        else {}
    )
    strata = reduce_blocks(
        samples_df,
        partial(_factor_block, features=features, terms=all_terms, basis=basis),
        _merge_strata,
    )
    split_indices = sorted({stratum.set_number for stratum in strata or ()})
    return {
        split_index: _assemble_design(strata, split_index, all_terms, basis)
        for split_index in split_indices
    }


def _factor_block(
    block: np.ndarray, features: Sequence[str], terms: Sequence[Monomial], basis: Basis
) -> _Strata:
    centres, scales = np.reshape(
        [basis.get(name, IDENTITY_SCALING) for name in features], (-1, 2)
    ).T
    splits = block[:, 0]
    labels = block[:, 1]
    values = (block[:, 2:] - centres) / scales
    tiers = (
        len(terms[-1])
        * np.log(np.abs(values).max(axis=1, initial=1))
        // np.log(_TIER_RATIO)
    )
    binary_cols = np.flatnonzero(((values == 0) | (values == 1)).all(axis=0))[
        :_MAX_STRATIFY_FEATURES
    ]
    stratum_ids = (tiers * (splits.max() + 1) + splits) * 2 ** len(
        binary_cols
    ) + values[:, binary_cols] @ 2 ** np.arange(len(binary_cols))

    strata: _Strata = {}
    for stratum_id in np.unique(stratum_ids):
        row_indices = np.flatnonzero(stratum_ids == stratum_id)
        zeros, ones = (
            tuple(features[i] for i in binary_cols if values[row_indices[0], i] == bit)
            for bit in (0, 1)
        )
        stratum = _Stratum(
            int(splits[row_indices[0]]), int(tiers[row_indices[0]]), zeros, ones
        )
        free_terms = stratum.free_terms(terms)
        # Process rows in batches small enough to fit in the CPU cache.
        factor = np.empty((0, len(free_terms) + 1))
        for batch in np.split(
            row_indices, range(_BATCH_ROWS, len(row_indices), _BATCH_ROWS)
        ):
            columns = _evaluate_terms(
                dict(zip(features, values[batch].T.copy())), free_terms, len(batch)
            )
            factor = _stacked_r_factor(factor, np.array([*columns, labels[batch]]).T)
        strata[stratum] = _FactoredBlock(
            len(row_indices),
            labels[row_indices].min(),
            labels[row_indices].max(),
            factor,
        )
    return strata


def _evaluate_terms(
    values: dict[str, np.ndarray], terms: Sequence[Monomial], rows: int
) -> list[np.ndarray]:
    """Evaluate ``terms`` with one multiplication each, by reusing earlier lower-degree terms."""
    products = {(): np.ones(rows)}
    for term in terms[1:]:
        products[term] = products[term[:-1]] * values[term[-1]]
    return list(products.values())


def _merge_strata(left: _Strata, right: _Strata) -> _Strata:
    merged = {
        stratum: _combine_factors([left[stratum], right[stratum]])
        for stratum in left.keys() & right.keys()
    }
    return left | right | merged


def _combine_factors(parts: Sequence[_FactoredBlock]) -> _FactoredBlock:
    row_counts, min_labels, max_labels, factors = zip(*parts)
    return _FactoredBlock(
        sum(row_counts), min(min_labels), max(max_labels), _stacked_r_factor(*factors)
    )


def _assemble_design(
    strata: _Strata, split_index: int, terms: Sequence[Monomial], basis: Basis
) -> Design:
    """Restore each stratum's omitted columns and merge one split's strata by tier."""
    blocks_by_tier: dict[int, list[_FactoredBlock]] = {}
    for stratum in sorted(
        stratum for stratum in strata if stratum.set_number == split_index
    ):
        free_term_indices = {
            term: i for i, term in enumerate(stratum.free_terms(terms))
        }
        source_cols = [free_term_indices[stratum.free_part(term)] for term in terms] + [
            -1
        ]
        is_nonzero = [set(stratum.zeros).isdisjoint(term) for term in terms] + [True]
        expanded_block = strata[stratum]._replace(
            factor=strata[stratum].factor[:, source_cols] * is_nonzero
        )
        blocks_by_tier.setdefault(stratum.tier, []).append(expanded_block)

    row_counts, min_labels, max_labels, factors = zip(
        *map(_combine_factors, blocks_by_tier.values())
    )
    row_scales = np.repeat(
        _TIER_RATIO ** np.array(list(blocks_by_tier)), list(map(len, factors))
    )
    term_indices = {term: i for i, term in enumerate(terms)}
    constant_label = (
        float(min(min_labels)) if min(min_labels) == max(max_labels) else None
    )
    return Design(
        term_indices,
        basis,
        np.vstack(factors),
        row_scales,
        sum(row_counts),
        constant_label,
    )


def _stacked_r_factor(*matrices: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(matrices), mode="r")
