"""In-memory solvers that compute model weights from the small R factor produced by Spark.

``columns`` and ``label`` are scaled so that ``||columns @ w - label||^2`` is the mean squared error of
the weights w. For `ridge` and `lasso` they are also centred.
"""

from __future__ import annotations

import numpy as np

# A linear combination of unit-norm columns with a norm below this is rounding noise and is treated as zero.
_RANK_TOLERANCE = 1e-12
# Coefficients below this in a linear dependency are rounding noise.
_DEPENDENCY_TOLERANCE = 1e-10
_MACHINE_EPSILON = np.finfo(float).eps
_MAX_LASSO_STEPS_PER_WEIGHT = 50


def least_squares(
    columns: np.ndarray,
    label: np.ndarray,
    row_scales: np.ndarray,
    norm_matrix: np.ndarray,
) -> np.ndarray:
    """Return the least-squares weights w, minimising ``||norm_matrix @ w||`` if they are not unique.

    Rows may differ by many orders of magnitude; ``row_scales`` gives their approximate scales.
    Linear dependencies are detected after normalising the rows, so that a very large row
    cannot make the others look like rounding noise.
    """
    row_normalised = columns / row_scales[:, None]
    column_norms = np.linalg.norm(row_normalised, axis=0)
    column_norms[column_norms == 0] = 1
    columns = columns / column_norms
    norm_matrix = norm_matrix / column_norms
    independent_cols, null_space = _find_linear_dependencies(
        row_normalised / column_norms
    )

    # Penalise each weight by the rounding error it adds to predictions. This only affects
    # weights whose cancellation would require more than double precision.
    rounding_penalty = _MACHINE_EPSILON * np.linalg.norm(columns, axis=0)
    augmented = np.vstack(
        [columns[:, independent_cols], np.diag(rounding_penalty[independent_cols])]
    )
    weights = np.zeros(len(column_norms))
    weights[independent_cols] = _solve_graded(
        augmented, np.pad(label, (0, len(independent_cols)))
    )

    if null_space.size:
        correction = null_space @ _solve_graded(
            norm_matrix @ null_space, norm_matrix @ weights
        )
        added_error = np.linalg.norm(columns @ correction) + np.linalg.norm(
            rounding_penalty * correction
        )
        if added_error <= 1e-8 * np.linalg.norm(label) + 4 * np.linalg.norm(
            rounding_penalty * weights
        ):
            weights -= correction
    return weights / column_norms


def ridge(columns: np.ndarray, label: np.ndarray, alpha: float) -> np.ndarray:
    """Return the weights that minimise ``MSE / 2 + alpha * sum(w^2) / 2``."""
    return np.linalg.solve(
        columns.T @ columns + alpha * np.eye(columns.shape[1]), label @ columns
    )


def lasso(columns: np.ndarray, label: np.ndarray, alpha: float) -> np.ndarray:
    """Return the weights that minimise ``MSE / 2 + alpha * sum(|w|)``.

    Weights enter the active set one at a time, largest KKT violation first, and leave when they
    reach zero, as in Lawson and Hanson's active-set method. Inactive weights are exactly 0.
    """
    gram = columns.T @ columns
    covariances = label @ columns
    # A tiny ridge penalty keeps the system non-singular and splits weight evenly among duplicate columns.
    gram += _RANK_TOLERANCE * np.diag(gram.diagonal())
    tolerance = 1e-14 * np.abs(covariances)
    weights = np.zeros(len(covariances))
    signs = np.zeros(len(covariances))

    for _ in range(_MAX_LASSO_STEPS_PER_WEIGHT * (len(covariances) + 1)):
        active = signs != 0
        candidate = np.zeros(len(covariances))
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (covariances - alpha * signs)[active]
        )

        zero_crossings = np.flatnonzero(candidate * signs < 0)
        if len(zero_crossings):
            step_sizes = weights[zero_crossings] / (weights - candidate)[zero_crossings]
            if step_sizes.max() == 0:
                return weights
            weights += step_sizes.min() * (candidate - weights)
            leaving_index = zero_crossings[step_sizes.argmin()]
            weights[leaving_index] = signs[leaving_index] = 0
            continue

        weights = candidate
        negative_gradient = covariances - gram @ candidate
        violations = np.where(active, 0, np.abs(negative_gradient) - alpha - tolerance)
        if not (violations > 0).any():
            return weights
        signs[violations.argmax()] = np.sign(negative_gradient[violations.argmax()])
    raise ArithmeticError(f"The lasso fit with alpha={alpha} did not settle")


def _find_linear_dependencies(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a maximal independent subset of the unit-norm ``columns``, and a null space basis."""
    r_factor, permutation = _pivoted_qr(columns, columns.shape[1], _RANK_TOLERANCE)
    rank = len(r_factor)
    coefficients = np.linalg.solve(r_factor[:, :rank], r_factor[:, rank:])
    coefficients[np.abs(coefficients) < _DEPENDENCY_TOLERANCE] = 0
    null_space = np.zeros((len(permutation), len(permutation) - rank))
    null_space[permutation] = np.vstack(
        [-coefficients, np.eye(len(permutation) - rank)]
    )
    return permutation[:rank], null_space


def _solve_graded(columns: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Solve least squares with row sorting and column pivoting for row-wise stability (Cox and Higham, 1998)."""
    row_order = np.argsort(-np.abs(columns).max(axis=1), kind="stable")
    r_factor, permutation = _pivoted_qr(
        np.column_stack([columns, label])[row_order], columns.shape[1], 0.0
    )
    weights = np.zeros(columns.shape[1])
    weights[permutation[: len(r_factor)]] = np.linalg.solve(
        r_factor[:, : len(r_factor)], r_factor[:, -1]
    )
    return weights


def _pivoted_qr(
    matrix: np.ndarray, num_pivot_cols: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return R and the permutation from a Householder QR that pivots on the first ``num_pivot_cols`` columns.

    R is truncated once no remaining pivot column has a norm above ``tolerance``.
    """
    columns = matrix.T.copy()
    permutation = np.arange(num_pivot_cols)
    rank = 0
    while rank < min(num_pivot_cols, len(matrix)):
        submatrix = columns[rank:, rank:]
        norms = np.sqrt(
            np.einsum("ij,ij->i", submatrix, submatrix)[: num_pivot_cols - rank]
        )
        pivot = int(norms.argmax())
        if norms[pivot] <= tolerance:
            break
        swap = [rank, rank + pivot]
        columns[swap], permutation[swap] = columns[swap[::-1]], permutation[swap[::-1]]
        reflector = submatrix[0] / np.copysign(norms[pivot], submatrix[0, 0])
        reflector[0] += 1
        submatrix -= np.outer(submatrix @ reflector / reflector[0], reflector)
        rank += 1
    return np.triu(columns.T[:rank]), permutation
