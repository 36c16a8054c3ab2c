"""Fit and score multiple models on one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelworks.functions.scalars import recode
from parcelworks.functions.sqltext import as_double, quoted
from parcelworks.models.design import Design, factor_designs
from parcelworks.models.metrics import Score
from parcelworks.models.model import Model
from parcelworks.models.spec import ModelSpec
from parcelworks.models.tweedie import fit_log_link
from parcelworks.operators.missing import is_complete
from parcelworks.operators.polynomial import Monomial
from parcelworks.operators.splits import SPLIT_COLUMN, TRAIN
from parcelworks.sources.literal import create_local_df


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its score on each split. ``model`` is None if there are no training rows."""

    spec: ModelSpec
    model: Model | None
    scores: Mapping[str, Score]


class SharedPass:
    """A lazily computed pass over a split DataFrame, reused across fits and searches.

    Supports any model without a log link whose terms are a subset of those in ``specs``.
    Instances are thread-safe.
    """

    def __init__(
        self, df: DataFrame, specs: Sequence[ModelSpec], label: str, sets: Sequence[str]
    ):
        self._df, self._sets = df, sets
        self._features = _distinct_features(specs)
        self._terms = {term for spec in specs for term in spec.terms}
        self._label = label
        self._lock = Lock()
        self._designs: dict[str, Design] | None = None

    def designs(
        self, features: Sequence[str], terms: Sequence[Monomial], sets: Sequence[str]
    ) -> dict[int, Design]:
        """Return designs keyed by index in ``sets``, or an empty dict if the fit needs a separate pass."""
        if not (set(features) <= set(self._features) and set(terms) <= self._terms):
            return {}
        with self._lock:
            if self._designs is None:
                self._designs = self._factor()
        return {
            index: self._designs[name]
            for index, name in enumerate(sets)
            if name in self._designs
        }

    def _factor(self) -> dict[str, Design]:
        designs = factor_designs(
            select_labelled_samples(self._df, self._features, self._label, self._sets),
            self._terms,
        )
        # Don't share the pass if rows were dropped: fits that don't use the missing feature still need them.
        if sum(design.rows for design in designs.values()) < self._df.count():
            return {}
        return {self._sets[index]: design for index, design in designs.items()}


def fit_models(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    label: str,
    sets: Sequence[str] | None = None,
    shared: SharedPass | None = None,
) -> list[FitResult]:
    """Fit each spec on the first split in ``sets`` and score it on every split.

    ``sets`` lists values of the ``split`` column; if omitted, all rows are treated as ``train``.
    To keep scores comparable, all models use the same rows: those with a label and every
    feature of every spec. Models without a log link share a single pass over ``df``, and can
    reuse a ``shared`` pass built on the same rows and label.
    """
    samples = select_labelled_samples(df, _distinct_features(specs), label, sets)
    split_names = sets or (TRAIN,)
    fits = {}

    if linear_specs := [spec for spec in specs if not spec.log_link]:
        designs = designs_for(samples, linear_specs, split_names, shared)
        fits |= {
            spec: fit_on_designs(designs, spec, split_names) for spec in linear_specs
        }
    if log_link_specs := [spec for spec in specs if spec.log_link]:
        for spec, (model, scores) in zip(
            log_link_specs, fit_log_link(samples, log_link_specs)
        ):
            fits[spec] = FitResult(
                spec, model, _scores_by_split_name(scores, split_names)
            )
    return [fits[spec] for spec in specs]


def designs_for(
    samples: DataFrame,
    specs: Sequence[ModelSpec],
    sets: Sequence[str],
    shared: SharedPass | None = None,
) -> dict[int, Design]:
    """Return designs of `select_labelled_samples` output for all terms in ``specs``, reusing ``shared`` if possible."""
    terms = [term for spec in specs for term in spec.terms]
    return (
        shared and shared.designs(samples.columns[2:], terms, sets)
    ) or factor_designs(samples, terms)


def fit_on_designs(
    designs: Mapping[int, Design], spec: ModelSpec, sets: Sequence[str]
) -> FitResult:
    """Fit and score one model from designs keyed by index in ``sets``, without rescanning the data."""
    model = designs[0].fit(spec) if 0 in designs else None
    scores = {index: design.score(model) for index, design in designs.items()}
    return FitResult(spec, model, _scores_by_split_name(scores, sets))


def select_labelled_samples(
    df: DataFrame, features: Sequence[str], label: str, sets: Sequence[str] | None
) -> DataFrame:
    """Select ``_set`` (the index in ``sets``), ``_label`` and the features from complete rows, as doubles."""
    complete_df = df.filter(is_complete(df, [label, *features]))
    split_index = lit(0.0)
    if sets:
        complete_df = complete_df.filter(col(SPLIT_COLUMN).isin(list(sets)))
        split_index = recode(
            SPLIT_COLUMN, {name: float(index) for index, name in enumerate(sets)}
        )
    return complete_df.withColumn("_set", split_index).selectExpr(
        "_set",
        f"{as_double(label)} AS _label",
        *(f"{as_double(feature)} AS {quoted(feature)}" for feature in features),
    )


def fit_weight_table(
    df: DataFrame, specs: Sequence[ModelSpec], label: str
) -> DataFrame:
    """Fit on all of ``df`` and return each model's intercept and weights with its hyperparameters."""
    rows = [
        (
            fit.spec.alpha,
            fit.spec.power,
            "*".join(term) or "intercept",
            weight,
            fit.scores[TRAIN].n,
        )
        for fit in fit_models(df, specs, label)
        if fit.model
        for term, weight in fit.model.plain_weights().items()
    ]
    schema = "alpha double, power double, term string, weight double, n bigint"
    return create_local_df(df.sparkSession, rows, schema)


def _distinct_features(specs: Sequence[ModelSpec]) -> list[str]:
    return list(dict.fromkeys(feature for spec in specs for feature in spec.features))


def _scores_by_split_name(
    scores: Mapping[int, Score], sets: Sequence[str]
) -> dict[str, Score]:
    return {name: scores.get(index, Score()) for index, name in enumerate(sets)}
