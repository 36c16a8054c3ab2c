"""Drivers of assessed value: statistical tests and charts on the training set, and the end-to-end pipeline."""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from parcelworks.operators.bootstrap import compute_trend_bands
from parcelworks.operators.charts import compute_histograms, group_by_grid_cell
from parcelworks.operators.outliers import trim_tails
from parcelworks.operators.rank_tests import kruskal_wallis
from parcelworks.operators.splits import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    VALIDATE,
    exact_split,
    separate_splits,
)
from parcelworks.operators.trends import trend_report
from parcelworks.plans import model_selection
from parcelworks.plans.acquisition import AcquisitionOptions, get_or_create_extract
from parcelworks.plans.analysis_sets import read_splits
from parcelworks.plans.error_study import CELL_SIZE
from parcelworks.plans.preparation import prepare_extract
from parcelworks.plans.rules import STUDY_YEAR, TAIL_STAGES
from parcelworks.plans.tables import AREA, PARCEL, VALUE
from parcelworks.plans.valuation import (
    CHOSEN_MODELS,
    FINAL_MODELS,
    SMALL_MODELS,
    model_table,
)
from parcelworks.session import run_concurrently
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import get_path_or_scratch, scratch_scope
from parcelworks.sources.stored import keep_result

TREND_VARIABLES = (AREA, "age", "roomcnt")
VALUE_BINS = 200


def value_trend_report(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Test whether value correlates with area, age and room count, and fit a trend line for each."""
    return trend_report(
        read_splits(spark, source_dir, TREND_VARIABLES, **origin).train,
        VALUE,
        TREND_VARIABLES,
    )


@scratch_scope()
def value_trend_bands(
    spark: SparkSession,
    source_dir: str,
    resamples: int = 2_000,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Compute 95% bootstrap confidence bands for the regressions of value on area, age and room count."""
    train = read_splits(spark, source_dir, [PARCEL, *TREND_VARIABLES], **origin).train
    return compute_trend_bands(
        train, PARCEL, VALUE, TREND_VARIABLES, resamples=resamples
    )


def value_location_report(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Report mean value by county and grid cell, with a Kruskal-Wallis test across counties."""
    return values_by_location(
        read_splits(
            spark, source_dir, ["county", "latitude", "longitude"], **origin
        ).train
    )


def value_distribution(
    spark: SparkSession,
    source_dir: str,
    bins: int = VALUE_BINS,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Compute a histogram of assessed value on the training set."""
    return value_histogram(
        read_splits(spark, source_dir, [VALUE], **origin).train, bins
    )


def run_value_study(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Write all value study tables under ``output_dir`` and return the model evaluation metrics.

    The extract is written as CSV, by default in the output directory, unless a complete one exists.
    All other tables derive from a single split of the extract, so the sources are not needed once
    it is written. A rerun in the same directory reuses complete tables and builds the rest.
    """
    output_path = get_path_or_scratch(spark, output_dir)
    read_or_build = partial(keep_result, spark, output_path)

    def split_homes() -> DataFrame:
        extract = get_or_create_extract(
            spark,
            source_dir,
            extract_dir or f"{output_path}/extract",
            year,
            ("csv", "parquet"),
        )
        return exact_split(
            trim_tails(prepare_extract(extract, year), TAIL_STAGES), PARCEL
        )

    splits_df = read_or_build("split_analysis_sets", split_homes)
    train = separate_splits(splits_df).train
    features_df = read_or_build("build_model_table", model_table, splits_df)
    shared_pass = model_selection.build_shared_pass(features_df)
    steps = {
        "model_search_glm": (
            model_selection.search_report,
            features_df,
            model_selection.SIZE_GRID,
            shared_pass,
        ),
        "model_search": (
            model_selection.search_report,
            features_df,
            model_selection.FULL_GRID,
            shared_pass,
        ),
        "evaluate_small_models": (
            model_selection.compare_models,
            features_df,
            SMALL_MODELS,
            shared_pass,
        ),
        "evaluate_final_models": (
            model_selection.compare_models,
            features_df,
            FINAL_MODELS,
            shared_pass,
        ),
        "evaluate_holdout": (model_selection.holdout_scores, features_df, shared_pass),
        "predicted_vs_actual": (
            model_selection.holdout_predictions,
            features_df,
            CHOSEN_MODELS,
            shared_pass,
        ),
        "value_trend_report": (trend_report, train, VALUE, TREND_VARIABLES),
        "value_location_report": (values_by_location, train),
        "value_distribution": (value_histogram, train),
        "mean_baseline": (model_selection.baseline_scores, splits_df),
    }
    results = dict(
        zip(
            steps,
            run_concurrently(
                spark,
                [partial(read_or_build, name, *step) for name, step in steps.items()],
            ),
        )
    )
    return _build_score_table(
        results, dict(splits_df.groupBy(SPLIT_COLUMN).count().collect())
    )


def values_by_location(train: DataFrame) -> DataFrame:
    """Compute the `value_location_report` output from the given training set."""
    test_result = kruskal_wallis(train, VALUE, ["county"]).first()
    return group_by_grid_cell(
        train, "latitude", "longitude", CELL_SIZE, by=["county"]
    ).agg(
        count("*").alias("num_homes"),
        avg(VALUE).alias("mean_value"),
        *(
            lit(test_result[name]).cast("double").alias(name)
            for name in ("h_statistic", "p_value")
        ),
    )


def value_histogram(train: DataFrame, bins: int = VALUE_BINS) -> DataFrame:
    """Compute the `value_distribution` output from the given training set."""
    return compute_histograms(train, [VALUE], bins).selectExpr(
        "bin", "bin_low", "bin_high", "num_rows AS num_homes"
    )


def _build_score_table(
    results: dict[str, DataFrame], split_counts: dict[str, int]
) -> DataFrame:
    """Collect the saved metrics tables, which are small, into one row per preset, model and split."""
    baseline = {
        row.split: (row.rmse, row.r2) for row in results["mean_baseline"].collect()
    }
    baseline_label = model_selection.FAMILY_LABELS["baseline"]
    scores = {
        ("baseline", baseline_label, split): baseline.get(split, (None, None))
        for split in (TRAIN, VALIDATE)
    }
    for preset in ("small", "final"):
        for row in results[f"evaluate_{preset}_models"].collect():
            scores[preset, row.model, TRAIN] = row.rmse_tr, row.r2_tr
            scores[preset, row.model, VALIDATE] = row.rmse_v, row.r2_v
    scores |= {
        (row.preset, "poly", TEST): (row.rmse, row.r2)
        for row in results["evaluate_holdout"].collect()
    }
    rows = [
        (*key, split_counts.get(key[-1], 0), *score) for key, score in scores.items()
    ]
    schema = (
        "preset string, model string, split string, n bigint, rmse double, r2 double"
    )
    return create_local_df(results["mean_baseline"].sparkSession, rows, schema)
