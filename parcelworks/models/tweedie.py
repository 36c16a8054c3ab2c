"""Tweedie models with a log link, fitted in batches by Newton's method.

The deviance is linear in the label, so rows with identical features are first aggregated into cells.
Each Newton step is then one pass over the cells that sums the loss, gradient and Hessian of every
model that has not yet converged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import column
from parcelworks.models.metrics import Score
from parcelworks.models.model import Model
from parcelworks.models.spec import ModelSpec
from parcelworks.operators.reduction import reduce_blocks
from parcelworks.sources.scratch import materialize, scratch_scope

_MODELS_PER_PASS = 256
_MAX_PASSES = 100
# A step that changes a typical log prediction by less than this is final, and its loss is not checked.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12

_CELL_AGGREGATIONS = {
    "rows": "count(*)",
    "mean": "avg(_label)",
    "squares": "var_pop(_label) * count(*)",
    "zeros": "count_if(_label = 0)",
    "positives": "count_if(_label > 0)",
    "positive_sum": "sum(greatest(_label, 0))",
    "low": "min(_label)",
    "high": "max(_label)",
}


class _CellBlock(NamedTuple):
    """Cell aggregates as column vectors, plus the design matrix ``inputs`` (intercept and features)."""

    set_number: np.ndarray
    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    zeros: np.ndarray
    positives: np.ndarray
    positive_sum: np.ndarray
    inputs: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> _CellBlock:
        """Split a block's columns into named fields."""
        *aggregates, features = np.hsplit(block, range(1, len(cls._fields)))
        return cls(*aggregates, np.c_[np.ones(len(block)), features])


class _Derivatives(NamedTuple):
    """Sums over the rows with valid labels; ``loss`` is half the deviance, up to a constant."""

    rows: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass
class _OptimizerState:
    """Newton optimizer state for one model.

    ``trial`` holds an intercept and a weight for every feature; ``free`` indexes those this model
    optimizes. If a trial has a higher loss than the ``accepted`` point, it backtracks toward that point.
    """

    spec: ModelSpec
    free: list[int]
    trial: np.ndarray
    accepted: np.ndarray | None = None
    loss: float = np.inf
    done: bool = False

    def advance(self, derivatives: _Derivatives) -> None:
        """Take a Newton step or backtrack, given the loss and derivatives at the current trial."""
        coefficients = self.trial[self.free]
        penalty = np.r_[0, np.full(len(self.free) - 1, self.spec.alpha)]
        loss = derivatives.loss / derivatives.rows + penalty @ coefficients**2 / 2
        if not (
            np.isfinite(derivatives.curvature).all()
            and loss <= self.loss + _LOSS_TOLERANCE * abs(self.loss)
        ):
            if self.accepted is None:
                raise ValueError("A Tweedie model needs finite features and labels")
            self.trial = self.accepted + (self.trial - self.accepted) / 3
            return

        gradient = (
            derivatives.gradient[self.free] / derivatives.rows + penalty * coefficients
        )
        hessian = derivatives.curvature[
            np.ix_(self.free, self.free)
        ] / derivatives.rows + np.diag(penalty)
        step = _solve_newton_step(hessian, gradient)
        self.accepted, self.loss = self.trial.copy(), loss
        self.trial[self.free] -= step
        self.done = step @ gradient <= _STEP_TOLERANCE**2 * hessian[0, 0]

    def model(self) -> Model:
        """Build a model from the current coefficients."""
        intercept, *weights = self.trial[self.free].tolist()
        return Model(intercept, dict(zip(self.spec.terms, weights)), log_link=True)


@scratch_scope()
def fit_log_link(
    samples: DataFrame, specs: Sequence[ModelSpec]
) -> list[tuple[Model | None, dict[int, Score]]]:
    """Fit models on split 0 of ``samples`` and score them on every split.

    The columns of ``samples`` are split index, label and features. Fitting skips labels whose
    deviance is undefined: negative values, and 0 when power >= 2. Scoring uses all rows. The model
    is None if no training label is positive.
    """
    features = samples.columns[2:]
    cells, label_stats = _aggregate_cells(samples, features)
    if 0 not in label_stats or not label_stats[0].positive_mean:
        return [
            (None, {index: Score(row.n) for index, row in label_stats.items()})
        ] * len(specs)

    initial_coefs = np.r_[np.log(label_stats[0].positive_mean), np.zeros(len(features))]
    fits = []
    for batch_start in range(0, len(specs), _MODELS_PER_PASS):
        optimizers = [
            _OptimizerState(
                spec,
                [0, *(1 + features.index(name) for name in spec.features)],
                initial_coefs.copy(),
            )
            for spec in specs[batch_start : batch_start + _MODELS_PER_PASS]
        ]
        _run_optimizers(cells.filter("_set = 0"), optimizers)
        fits += zip(
            (optimizer.model() for optimizer in optimizers),
            _compute_scores(cells, label_stats, optimizers),
        )
    return fits


def _aggregate_cells(
    samples: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, dict[int, Row]]:
    """Return materialized cells in `_CellBlock` column order, and label statistics for each split."""
    agg_exprs = [
        expr(f"double({sql}) AS _{name}") for name, sql in _CELL_AGGREGATIONS.items()
    ]
    cells = materialize(samples.groupBy("_set", *map(column, features)).agg(*agg_exprs))
    label_stats = cells.groupBy(expr("int(_set) AS number")).agg(
        expr("bigint(sum(_rows)) AS n"),
        expr("sum(_rows * _mean) / sum(_rows) AS mean"),
        expr("try_divide(sum(_positive_sum), sum(_positives)) AS positive_mean"),
        expr("IF(min(_low) = max(_high), min(_low), NULL) AS only_label"),
    )
    ordered_columns = [
        "_set",
        *(f"_{name}" for name in _CellBlock._fields[1:-1]),
        *map(column, features),
    ]
    return cells.select(*ordered_columns), {
        row.number: row for row in label_stats.collect()
    }


def _run_optimizers(cells: DataFrame, optimizers: Sequence[_OptimizerState]) -> None:
    for _ in range(_MAX_PASSES):
        optimizers = [optimizer for optimizer in optimizers if not optimizer.done]
        if not optimizers:
            return
        trials = np.array([optimizer.trial for optimizer in optimizers])
        powers = np.array([optimizer.spec.power for optimizer in optimizers])
        derivatives = reduce_blocks(
            cells, partial(_compute_derivatives, trials=trials, powers=powers), _add
        )
        for optimizer, model_derivatives in zip(optimizers, zip(*derivatives)):
            optimizer.advance(_Derivatives(*model_derivatives))
    raise ArithmeticError(
        f"No convergence after {_MAX_PASSES} passes for {optimizers[0].spec}"
    )


def _compute_derivatives(
    block: np.ndarray, trials: np.ndarray, powers: np.ndarray
) -> _Derivatives:
    """Sum the loss and derivatives over a block, with models along the first axis."""
    cells = _CellBlock.of(block)
    linear_predictor = cells.inputs @ trials.T
    row_counts = cells.positives + cells.zeros * (powers < 2)
    # A trial that overflows gets an infinite loss and is rejected.
    with np.errstate(all="ignore"):
        expected = row_counts * np.exp((2 - powers) * linear_predictor)
        observed = cells.positive_sum * np.exp((1 - powers) * linear_predictor)
        loss = np.where(
            powers == 2, row_counts * linear_predictor, expected / (2 - powers)
        )
        loss -= np.where(
            powers == 1, cells.positive_sum * linear_predictor, observed / (1 - powers)
        )
        # Above power 2 the second derivative can be negative, so use its expectation (Fisher scoring).
        hessian_weights = np.where(
            powers <= 2, (2 - powers) * expected + (powers - 1) * observed, expected
        )
        return _Derivatives(
            row_counts.sum(axis=0),
            loss.sum(axis=0),
            gradient=(expected - observed).T @ cells.inputs,
            curvature=np.tensordot(
                hessian_weights.T,
                cells.inputs[:, :, None] * cells.inputs[:, None, :],
                1,
            ),
        )


def _add(left: _Derivatives, right: _Derivatives) -> _Derivatives:
    return _Derivatives(*map(np.add, left, right))


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step with diagonal scaling, ignoring directions with near-zero curvature."""
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1.0))
    step, *_ = np.linalg.lstsq(
        hessian / np.outer(scale, scale), gradient / scale, rcond=1e-13
    )
    return step / scale


def _compute_scores(
    cells: DataFrame, label_stats: dict[int, Row], optimizers: Sequence[_OptimizerState]
) -> list[dict[int, Score]]:
    trials = np.array([optimizer.trial for optimizer in optimizers])
    means = np.array(
        [
            label_stats[i].mean if i in label_stats else 0.0
            for i in range(max(label_stats) + 1)
        ]
    )
    squared_errors = reduce_blocks(
        cells, partial(_compute_squared_errors, trials=trials, set_means=means), np.add
    )
    baseline_errors, *errors_by_model = squared_errors.T
    return [
        {
            index: Score.from_squares(
                row.n, errors[index], baseline_errors[index], row.only_label
            )
            for index, row in label_stats.items()
        }
        for errors in errors_by_model
    ]


def _compute_squared_errors(
    block: np.ndarray, trials: np.ndarray, set_means: np.ndarray
) -> np.ndarray:
    """Return one row per split: the sum of squared errors for the split mean, then for each model."""
    cells = _CellBlock.of(block)
    split_indices = cells.set_number[:, 0].astype(int)
    predicted = np.c_[set_means[split_indices], np.exp(cells.inputs @ trials.T)]
    squared_errors = cells.squares + cells.rows * (cells.mean - predicted) ** 2
    return np.array(
        [
            squared_errors[split_indices == index].sum(axis=0)
            for index in range(len(set_means))
        ]
    )
