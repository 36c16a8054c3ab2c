"""Exhaustive grid search over feature subsets, model families and hyperparameters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from numbers import Real

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import (
    FitResult,
    SharedPass,
    designs_for,
    fit_models,
    fit_on_designs,
    select_labelled_samples,
)
from parcelworks.operators.splits import TRAIN, VALIDATE
from parcelworks.session import run_concurrently
from parcelworks.sources.literal import create_local_df

_SEARCH_SPLITS = (TRAIN, VALIDATE)
_RESULT_SCHEMA = (
    "family string, features array<string>, degree int, alpha double, power double,"
    " settings string, rmse_tr double, rmse_v double, r2_tr double, r2_v double"
)


@dataclass(frozen=True)
class SearchGrid:
    """The search space. Each hyperparameter is a single value or a sequence of values.

    Every non-empty subset of ``features`` gets a linear model, a lasso model per alpha, a
    polynomial per degree, and a Tweedie model per power and alpha.
    """

    features: Sequence[str]
    alphas: float | Sequence[float] = 1
    degrees: int | Sequence[int] = 2
    powers: float | Sequence[float] = ()

    @property
    def num_subsets(self) -> int:
        """The number of feature subsets, including the empty one that represents the mean baseline."""
        return 2 ** len(self.features)

    @property
    def widest(self) -> list[ModelSpec]:
        """The specs that use all features. Together they cover the terms of every candidate."""
        return self.candidates(self.num_subsets - 1)

    def candidates(self, subset_mask: int) -> list[ModelSpec]:
        """Return the model specs for the features selected by the bitmask ``subset_mask``."""
        features = [
            name for bit, name in enumerate(self.features) if subset_mask >> bit & 1
        ]
        if not features:
            return [ModelSpec.baseline()]
        alphas, degrees, powers = map(
            _as_distinct_list, (self.alphas, self.degrees, self.powers)
        )
        return [
            ModelSpec.linear(features),
            *(ModelSpec.lasso(features, alpha) for alpha in alphas),
            *(ModelSpec.polynomial(features, degree) for degree in degrees),
            *(
                ModelSpec.tweedie(features, power, alpha)
                for alpha in alphas
                for power in powers
            ),
        ]


def search_models(
    df: DataFrame,
    grid: SearchGrid,
    label_col: str,
    shared_pass: SharedPass | None = None,
) -> DataFrame:
    """Fit every candidate on the training split and return its exact training and validation metrics.

    One pass, optionally ``shared_pass``, reduces the two splits to their designs. The subsets, whose
    number doubles with each feature, are then distributed across tasks that fit from the designs alone.
    Log-link models need additional passes, which they share and which run concurrently with the first.
    """
    spark = df.sparkSession
    samples_df = select_labelled_samples(df, grid.features, label_col, _SEARCH_SPLITS)
    jobs = [partial(designs_for, samples_df, grid.widest, _SEARCH_SPLITS, shared_pass)]
    if any(spec.log_link for spec in grid.widest):
        all_specs = (
            spec
            for subset_mask in range(grid.num_subsets)
            for spec in grid.candidates(subset_mask)
        )
        jobs.append(
            partial(
                fit_models,
                df,
                [spec for spec in all_specs if spec.log_link],
                label_col,
                _SEARCH_SPLITS,
            )
        )
    designs, *log_link_results = run_concurrently(spark, jobs)

    def fit_subsets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            specs = (
                spec
                for subset_mask in batch["id"]
                for spec in grid.candidates(subset_mask)
            )
            fits = (
                fit_on_designs(designs, spec, _SEARCH_SPLITS)
                for spec in specs
                if not spec.log_link
            )
            yield pd.DataFrame(map(_to_result_row, fits))

    # An odd multiplier permutes the subsets, avoiding skew from the large ones all landing in the last partition.
    subsets_df = spark.range(grid.num_subsets).selectExpr(
        f"id * 40503 % {grid.num_subsets} AS id"
    )
    results_df = subsets_df.mapInPandas(fit_subsets, _RESULT_SCHEMA)
    for fits in log_link_results:
        results_df = results_df.union(
            create_local_df(spark, map(_to_result_row, fits), _RESULT_SCHEMA)
        )
    return results_df


def select_best_per_family(results_df: DataFrame) -> list[ModelSpec]:
    """Return the candidate with the lowest validation RMSE for each family in the search results.

    Ties are broken in favour of the candidate with the fewest features.
    """
    sort_key = "struct(rmse_v IS NULL, rmse_v, size(features), features, settings)"
    best_df = results_df.groupBy("family").agg(
        expr(f"min_by(struct(features, degree, alpha, power), {sort_key})")
    )
    return [
        ModelSpec(family, tuple(features), degree, alpha, power)
        for family, (features, degree, alpha, power) in sorted(best_df.collect())
    ]


def _to_result_row(fit: FitResult) -> tuple:
    family, features, *hyperparameters = astuple(fit.spec)
    train_score = fit.scores[TRAIN]
    validation_score = fit.scores[VALIDATE]
    metrics = (
        train_score.rmse,
        validation_score.rmse,
        train_score.r2,
        validation_score.r2,
    )
    return family, list(features), *hyperparameters, fit.spec.settings, *metrics


def _as_distinct_list(setting: float | Sequence[float]) -> Sequence[float]:
    return [setting] if isinstance(setting, Real) else list(dict.fromkeys(setting))
