"""Value model selection on the validation set, and evaluation of the selected models on the test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit

from parcelworks.functions.scalars import recode
from parcelworks.models.metrics import R2_DIGITS, RMSE_DIGITS
from parcelworks.models.search import SearchGrid, select_best_per_family, search_models
from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import SharedPass, fit_models
from parcelworks.operators.charts import DEFAULT_BINS, build_bin_exprs
from parcelworks.operators.scaling import fit_standard
from parcelworks.operators.splits import TEST, TRAIN, VALIDATE, separate_splits
from parcelworks.plans.acquisition import AcquisitionOptions
from parcelworks.plans.analysis_sets import split_analysis_sets
from parcelworks.plans.error_study import CANDIDATE_ERROR_DRIVERS
from parcelworks.plans.tables import LOG_ERROR, PARCEL, VALUE
from parcelworks.plans.valuation import (
    ALL_FEATURES,
    CHOSEN_MODELS,
    FINAL_MODELS,
    LABEL,
    SIZE_FEATURES,
    SMALL_MODELS,
    build_model_table,
    get_preset,
)
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import scratch_scope

# Model family labels for search reports, and the placeholder for no features or hyperparameters.
FAMILY_LABELS = {
    "baseline": "bl_mean",
    "linear": "LinearRegression",
    "lasso": "LassoLars",
    "polynomial": "PolynomialFeature",
    "tweedie": "TweedieRegressor",
}
_NONE_LABEL = "None"

# Default parameter grids for the two searches.
FULL_GRID = SearchGrid(ALL_FEATURES, alphas=1, degrees=2)
SIZE_GRID = SearchGrid(SIZE_FEATURES, alphas=(1, 4, 9), degrees=2, powers=(1.75, 2))


@scratch_scope()
def mean_baseline(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Score the baseline model, which always predicts the training mean."""
    return baseline_scores(split_analysis_sets(spark, source_dir, [VALUE], **origin))


@scratch_scope()
def model_search(
    spark: SparkSession,
    source_dir: str,
    features: Sequence[str] = FULL_GRID.features,
    alphas: float | Sequence[float] = FULL_GRID.alphas,
    degrees: int | Sequence[int] = FULL_GRID.degrees,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Score linear, lasso and polynomial models on every subset of the features."""
    grid = SearchGrid(features, alphas, degrees)
    return search_report(build_model_table(spark, source_dir, **origin), grid)


@scratch_scope()
def model_search_glm(
    spark: SparkSession,
    source_dir: str,
    features: Sequence[str] = SIZE_GRID.features,
    alphas: float | Sequence[float] = SIZE_GRID.alphas,
    degrees: int | Sequence[int] = SIZE_GRID.degrees,
    powers: float | Sequence[float] = SIZE_GRID.powers,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Score linear, lasso, polynomial and Tweedie models on every subset of the size features."""
    grid = SearchGrid(features, alphas, degrees, powers)
    return search_report(build_model_table(spark, source_dir, **origin), grid)


@scratch_scope()
def select_best_models(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Select each family's best model in the full grid by validation score, then score it on the test set."""
    table = build_model_table(spark, source_dir, **origin)
    best_specs = select_best_per_family(search_models(table, FULL_GRID, LABEL))
    rows = []
    for fit in fit_models(table, best_specs, LABEL, (TRAIN, VALIDATE, TEST)):
        spec = fit.spec
        val_score = fit.scores[VALIDATE]
        test_score = fit.scores[TEST].rounded()
        if spec.features:
            val_score = val_score.rounded()
        model_labels = (
            FAMILY_LABELS[spec.family],
            ",".join(spec.features) or _NONE_LABEL,
        )
        rows.append(
            (
                *model_labels,
                spec.settings or _NONE_LABEL,
                val_score.rmse,
                val_score.r2,
                test_score.rmse,
                test_score.r2,
            )
        )
    schema = (
        "model string, features string, params string,"
        " rmse_v double, r2_v double, rmse_t double, r2_t double"
    )
    return create_local_df(spark, rows, schema)


@scratch_scope()
def evaluate_small_models(
    spark: SparkSession,
    source_dir: str,
    preset: str | None = None,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Compare the size-only presets on the training and validation sets: ``lr``, ``poly``, ``lasso``, ``tweedie``."""
    presets = _select_presets(SMALL_MODELS, preset)
    return compare_models(build_model_table(spark, source_dir, **origin), presets)


@scratch_scope()
def evaluate_final_models(
    spark: SparkSession,
    source_dir: str,
    preset: str | None = None,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Compare the presets with location and age on the training and validation sets: ``lr``, ``poly``, ``lasso``."""
    presets = _select_presets(FINAL_MODELS, preset)
    return compare_models(build_model_table(spark, source_dir, **origin), presets)


@scratch_scope()
def evaluate_holdout(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Fit the two selected polynomial models on the training set only, and score them on the test set."""
    return holdout_scores(build_model_table(spark, source_dir, **origin))


def predicted_vs_actual(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Return each test home's actual value, both selected models' predictions, and the test set mean."""
    return holdout_predictions(build_model_table(spark, source_dir, **origin))


def holdout_errors_by_value(
    spark: SparkSession,
    source_dir: str,
    bins: int = DEFAULT_BINS,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Aggregate test errors by value bin to show where the selected models over- or underpredict."""
    table = build_model_table(spark, source_dir, **origin)
    actuals = separate_splits(table).test.selectExpr(f"{LABEL} AS actual")
    (bin_expr,) = build_bin_exprs(actuals, ["actual"], bins)
    return (
        holdout_predictions(table)
        .groupBy("preset", expr(f"{bin_expr} AS bin"))
        .agg(
            expr("count(*) AS n"),
            expr("avg(actual) AS mean_actual"),
            expr("avg(predicted) AS mean_predicted"),
            expr("sqrt(avg(pow(predicted - actual, 2))) AS rmse"),
            expr("sqrt(avg(pow(baseline - actual, 2))) AS baseline_rmse"),
        )
    )


@scratch_scope()
def logerror_model_comparison(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Compare models that predict log error from value, year built and area against the mean baseline."""
    split_df = split_analysis_sets(spark, source_dir, CANDIDATE_ERROR_DRIVERS, **origin)
    scaled_df = fit_standard(
        separate_splits(split_df).train, CANDIDATE_ERROR_DRIVERS
    ).transform(split_df, suffix="")
    specs = {
        "baseline": ModelSpec.baseline(),
        "lr": ModelSpec.linear(CANDIDATE_ERROR_DRIVERS),
        "poly": ModelSpec.polynomial(CANDIDATE_ERROR_DRIVERS, degree=2),
    }
    fits = fit_models(scaled_df, list(specs.values()), LOG_ERROR, (TRAIN, VALIDATE))
    rows = [
        (name, split, score.n, score.rmse, score.r2)
        for name, fit in zip(specs, fits)
        for split, score in fit.scores.items()
        if score.n
    ]
    return create_local_df(
        spark, rows, "model string, split string, n bigint, rmse double, r2 double"
    )


def baseline_scores(sets: DataFrame) -> DataFrame:
    """Build the `mean_baseline` report for any DataFrame of homes with split assignments."""
    (fit,) = fit_models(sets, [ModelSpec.baseline()], VALUE, (TRAIN, VALIDATE))
    train_mean = fit.model.intercept if fit.model else None
    rows = [
        (split, score.n, train_mean, score.rmse, score.r2)
        for split, score in fit.scores.items()
        if score.n
    ]
    schema = "split string, n bigint, baseline_value double, rmse double, r2 double"
    return create_local_df(sets.sparkSession, rows, schema)


def build_shared_pass(table: DataFrame) -> SharedPass:
    """Build a single pass over all three splits of a model table, shared by both searches and all presets."""
    specs = [
        *FULL_GRID.widest,
        *SIZE_GRID.widest,
        *SMALL_MODELS.values(),
        *FINAL_MODELS.values(),
    ]
    return SharedPass(table, specs, LABEL, (TRAIN, VALIDATE, TEST))


def search_report(
    table: DataFrame, grid: SearchGrid, shared: SharedPass | None = None
) -> DataFrame:
    """Run a grid search on a model table and report the scores, rounding all but the baseline's."""
    results = search_models(table, grid, LABEL, shared)
    digits_by_metric = {
        "rmse_tr": RMSE_DIGITS,
        "rmse_v": RMSE_DIGITS,
        "r2_tr": R2_DIGITS,
        "r2_v": R2_DIGITS,
    }
    return results.withColumn("model", recode("family", FAMILY_LABELS)).selectExpr(
        "model",
        f"IF(family = 'baseline', '{_NONE_LABEL}', array_join(features, ',')) AS features",
        f"coalesce(settings, '{_NONE_LABEL}') AS params",
        *(
            f"IF(family = 'baseline', {metric}, bround({metric}, {digits})) AS {metric}"
            for metric, digits in digits_by_metric.items()
        ),
    )


def compare_models(
    table: DataFrame, specs: Mapping[str, ModelSpec], shared: SharedPass | None = None
) -> DataFrame:
    """Fit named models on a model table's training set, and score them on the training and validation sets."""
    rows = []
    for name, fit in zip(
        specs, fit_models(table, list(specs.values()), LABEL, (TRAIN, VALIDATE), shared)
    ):
        train_score = fit.scores[TRAIN].rounded()
        val_score = fit.scores[VALIDATE].rounded()
        rows.append(
            (name, train_score.rmse, val_score.rmse, train_score.r2, val_score.r2)
        )
    schema = "model string, rmse_tr double, rmse_v double, r2_tr double, r2_v double"
    return create_local_df(table.sparkSession, rows, schema)


def holdout_scores(table: DataFrame, shared: SharedPass | None = None) -> DataFrame:
    """Fit the selected models on a model table's training set, and score them on its test set."""
    rows = []
    for name, fit in zip(
        CHOSEN_MODELS,
        fit_models(table, list(CHOSEN_MODELS.values()), LABEL, (TRAIN, TEST), shared),
    ):
        score = fit.scores[TEST].rounded()
        num_test_rows = score.n if fit.model else separate_splits(table).test.count()
        rows.append((name, num_test_rows, score.rmse, score.r2))
    return create_local_df(
        table.sparkSession, rows, "preset string, n bigint, rmse double, r2 double"
    )


def holdout_predictions(
    table: DataFrame,
    specs: Mapping[str, ModelSpec] = CHOSEN_MODELS,
    shared: SharedPass | None = None,
) -> DataFrame:
    """Fit named models on a model table's training set, and return predictions for its test set."""
    train, _, test = separate_splits(table)
    predictions = {
        name: fit.model.prediction() if fit.model else lit(None).cast("double")
        for name, fit in zip(
            specs, fit_models(train, list(specs.values()), LABEL, shared=shared)
        )
    }
    return (
        test.withColumns({**predictions, "baseline": test.agg(avg(LABEL)).scalar()})
        .unpivot([PARCEL, LABEL, "baseline"], list(specs), "preset", "predicted")
        .selectExpr("preset", PARCEL, f"{LABEL} AS actual", "predicted", "baseline")
    )


def _select_presets(
    presets: Mapping[str, ModelSpec], name: str | None
) -> Mapping[str, ModelSpec]:
    return presets if name is None else {name: get_preset(presets, name)}
