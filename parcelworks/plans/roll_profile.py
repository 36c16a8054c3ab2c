"""Raw data profiling: missing values, distributions, outliers and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators.charts import DEFAULT_BINS, compute_histograms
from parcelworks.operators.columns import (
    get_float_columns,
    get_numeric_columns,
    get_string_columns,
)
from parcelworks.operators.correlation import approx_spearman_pairs, pearson_matrix
from parcelworks.operators.joins import join_code_descriptions
from parcelworks.operators.missing import (
    materialize_with_counts,
    count_missing_by_column,
    count_missing_by_row,
)
from parcelworks.operators.outliers import (
    build_fence_report,
    fit_fences,
    with_outlier_flags,
)
from parcelworks.operators.profile import (
    classify_columns,
    profile_columns,
    value_counts,
)
from parcelworks.operators.quantiles import build_quantile_table
from parcelworks.plans.acquisition import AcquisitionOptions, read_acquired
from parcelworks.plans.tables import (
    AREA,
    LAND_VALUE,
    LOG_ERROR,
    PARCEL,
    STRUCTURE_VALUE,
    VALUE,
    read_lookups,
    read_roll,
    read_sales,
)
from parcelworks.sources.csv import read_csv
from parcelworks.sources.scratch import materialize, scratch_scope

# The quartiles plus the quantile levels used for tail trimming.
QUANTILE_LEVELS = (0.005, 0.25, 0.5, 0.75, 0.98, 0.99, 0.9965)

# Export columns to read as strings even if they look numeric or are almost entirely null.
EXPORT_TYPE_OVERRIDES = {"buildingclassdesc": "string", "fips": "string"}

# Measures screened for monotonic relationships.
SCREENED_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    AREA,
    "yearbuilt",
    "latitude",
    "longitude",
    VALUE,
    LAND_VALUE,
    "taxamount",
)


@scratch_scope()
def profile_acquired_properties(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Profile each column of the sold parcels: kind, missing values, mean, spread and quartiles."""
    acquired = read_acquired(spark, source_dir, **origin)
    materialized_df, non_null_counts = materialize_with_counts(
        acquired, get_string_columns(acquired)
    )
    return profile_columns(materialized_df, non_null_counts)


def acquired_value_counts(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Count and rank the values in each string column of the sold parcels."""
    return value_counts(read_acquired(spark, source_dir, **origin))


def acquired_histograms(
    spark: SparkSession,
    source_dir: str,
    bins: int = DEFAULT_BINS,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Compute a histogram for each numeric column of the sold parcels."""
    acquired = read_acquired(spark, source_dir, **origin)
    numeric_df = materialize(acquired.selectExpr(*get_numeric_columns(acquired)))
    return compute_histograms(numeric_df, numeric_df.columns, bins)


def profile_csv_export(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str] = EXPORT_TYPE_OVERRIDES,
    multiline: bool = True,
) -> DataFrame:
    """Infer the schema of a CSV export of the roll and classify each column."""
    typed_df, non_null_counts = read_csv(
        spark, path, overrides=overrides, multiline=multiline, return_counts=True
    )
    return classify_columns(typed_df, non_null_counts)


def nulls_by_column(
    spark: SparkSession, source_dir: str, first: int = 1, last: int | None = None
) -> DataFrame:
    """Count missing values in each roll column from position ``first`` to ``last``."""
    return count_missing_by_column(read_roll(spark, source_dir), first, last)


def nulls_by_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing values per parcel and number the rows by descending count."""
    return count_missing_by_row(read_roll(spark, source_dir), PARCEL)


def text_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and rank the values in the roll's string columns and lookup descriptions."""
    return value_counts(
        join_code_descriptions(
            read_roll(spark, source_dir), read_lookups(spark, source_dir)
        )
    )


def numeric_histograms(
    spark: SparkSession, source_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram for each numeric column of the roll."""
    roll = read_roll(spark, source_dir)
    return compute_histograms(roll, get_numeric_columns(roll), bins)


def exact_quantiles(
    spark: SparkSession, source_dir: str, levels: Sequence[float] = QUANTILE_LEVELS
) -> DataFrame:
    """Compute exact quantiles of the sales' log error and the roll's value, tax and area columns."""
    measures = [VALUE, STRUCTURE_VALUE, LAND_VALUE, "taxamount", AREA]
    combined_df = union_errors_and_measures(spark, source_dir, measures)
    return build_quantile_table(combined_df, combined_df.columns, levels)


def approx_quantiles(
    spark: SparkSession,
    source_dir: str,
    levels: Sequence[float] = QUANTILE_LEVELS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the quantiles of each roll measure with a relative rank error of at most ``rank_error``."""
    roll = read_roll(spark, source_dir)
    return build_quantile_table(roll, get_float_columns(roll), levels, rank_error)


def outlier_fences(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    """Report the interquartile range (IQR) fences and outlier counts for each roll measure."""
    roll = read_roll(spark, source_dir)
    return build_fence_report(roll, fit_fences(roll, get_float_columns(roll), k))


def outlier_flags(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    """Flag values outside the IQR fences for each parcel and measure."""
    roll = read_roll(spark, source_dir)
    measures = get_float_columns(roll)
    flagged_df = with_outlier_flags(
        roll.selectExpr(PARCEL, *measures), fit_fences(roll, measures, k)
    )
    return flagged_df.drop(*measures)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the roll measures using pairwise-complete rows."""
    roll = read_roll(spark, source_dir)
    return pearson_matrix(roll, get_float_columns(roll))


def approx_spearman_matrix(
    spark: SparkSession, source_dir: str, error: float = 0.01
) -> DataFrame:
    """Approximate the Spearman correlation of each pair of `SCREENED_MEASURES` to within ``error``."""
    return approx_spearman_pairs(
        read_roll(spark, source_dir), sorted(SCREENED_MEASURES), error
    )


def union_errors_and_measures(
    spark: SparkSession, source_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Union the sales' log errors with the roll's ``measures`` so that one pass covers both tables."""
    errors = read_sales(spark, source_dir).select(LOG_ERROR)
    parcels = read_roll(spark, source_dir).select(*measures)
    return errors.unionByName(parcels, allowMissingColumns=True)
