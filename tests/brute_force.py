"""Naive in-memory reference implementations of regression fitting and outlier trimming."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd

from parcelworks.models.spec import ModelSpec
from parcelworks.operators.outliers import TailQuantiles


def coefficients(train: pd.DataFrame, spec: ModelSpec, label: str) -> np.ndarray:
    """Fit the model and return the intercept followed by the weights."""
    x = build_design_matrix(train, spec)
    y = train[label].to_numpy(float)
    if spec.log_link:
        is_valid = y > 0 if spec.power >= 2 else y >= 0
        return _reweighted_least_squares(
            x[is_valid], y[is_valid], spec.power, spec.alpha
        )
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xy_cov = centred.T @ y / len(y)
    if spec.alpha == 0:
        weights = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-12)[0]
    elif spec.family == "lasso":
        weights = _coordinate_descent(gram, xy_cov, spec.alpha)
    else:
        weights = np.linalg.inv(gram + spec.alpha * np.eye(len(xy_cov))) @ xy_cov
    return np.r_[y.mean() - x.mean(axis=0) @ weights, weights]


def predictor(
    train: pd.DataFrame, spec: ModelSpec, label: str
) -> Callable[[pd.DataFrame], np.ndarray]:
    intercept, *weights = coefficients(train, spec, label)

    def predict(df: pd.DataFrame) -> np.ndarray:
        linear_predictor = intercept + build_design_matrix(df, spec) @ weights
        return np.exp(linear_predictor) if spec.log_link else linear_predictor

    return predict


def rmse_and_r2(actual: pd.Series, predicted: np.ndarray) -> tuple[float, float]:
    mse = float(np.mean((actual - predicted) ** 2))
    return mse**0.5, 1 - mse / float(np.var(actual))


def build_design_matrix(df: pd.DataFrame, spec: ModelSpec) -> np.ndarray:
    x = df[list(spec.features)].to_numpy(float)
    terms = [
        x[:, list(factors)].prod(axis=1)
        for degree in range(1, spec.degree + 1)
        for factors in itertools.combinations_with_replacement(
            range(x.shape[1]), degree
        )
    ]
    return np.array(terms).reshape(len(terms), len(df)).T


def trim_iteratively(
    values: np.ndarray, tails: TailQuantiles, max_cuts: int = 50
) -> list[tuple]:
    """Trim the tails until skewness and kurtosis are acceptable, returning one report row per iteration."""
    report_rows = []
    for iteration in range(max_cuts + 1):
        min_value, max_value = (
            (float(values.min()), float(values.max())) if len(values) else (None, None)
        )
        skew = kurtosis = None
        if min_value != max_value:
            z_scores = (values - values.mean()) / values.std()
            skew = float(np.mean(z_scores**3))
            kurtosis = float(np.mean(z_scores**4) - 3)
        is_acceptable = skew is not None and abs(skew) <= 2 and abs(kurtosis) <= 7
        report_rows.append(
            (
                tails.column,
                iteration,
                len(values),
                min_value,
                max_value,
                skew,
                kurtosis,
                is_acceptable,
            )
        )
        if is_acceptable or skew is None:
            break
        lower_bound = (
            -np.inf if tails.lower is None else np.quantile(values, tails.lower)
        )
        values = values[
            (values > lower_bound) & (values < np.quantile(values, tails.upper))
        ]
    return report_rows


def _coordinate_descent(
    gram: np.ndarray, xy_cov: np.ndarray, alpha: float
) -> np.ndarray:
    weights = np.zeros(len(xy_cov))
    while True:
        previous_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal()):
            partial_residual_cov = (
                xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(partial_residual_cov)
                * max(abs(partial_residual_cov) - alpha, 0)
                / gram[j, j]
            )
        if np.abs(weights - previous_weights).max() <= 1e-13 * np.abs(weights).max():
            return weights


def _reweighted_least_squares(
    x: np.ndarray, y: np.ndarray, power: float, alpha: float
) -> np.ndarray:
    x = np.c_[np.ones(len(y)), x]
    penalty = alpha * len(y) * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.r_[np.log(y.mean()), np.zeros(x.shape[1] - 1)]
    for _ in range(400):
        mean = np.exp(x @ beta)
        score = x.T @ ((y - mean) * mean ** (1 - power)) - penalty @ beta
        beta += 0.2 * np.linalg.solve(x.T * mean ** (2 - power) @ x + penalty, score)
    return beta
