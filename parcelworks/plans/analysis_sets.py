"""Trimming, splitting, scaling and encoding the analysis table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators.columns import get_numeric_columns
from parcelworks.operators.encoding import fit_category_levels
from parcelworks.operators.outliers import (
    fit_fences,
    split_outliers,
    trim_tails,
    trim_to_fences,
    with_outlier_flags,
)
from parcelworks.operators.scaling import Scaler, fit_minmax, fit_robust, fit_standard
from parcelworks.operators.splits import (
    DEFAULT_SEED,
    DatasetSplits,
    separate_splits,
    shuffle_digest,
    split_by_digest,
)
from parcelworks.plans.acquisition import AcquisitionOptions
from parcelworks.plans.preparation import read_homes
from parcelworks.plans.rules import (
    OUTLIER_MEASURES,
    HOME_COLUMNS,
    HOME_TEXT_COLUMNS,
    TAIL_STAGES,
    TRIMMED_MEASURES,
)
from parcelworks.plans.tables import PARCEL
from parcelworks.sources.scratch import get_path_or_scratch, scratch_scope
from parcelworks.sources.stored import StoredTable


def home_outlier_flags(
    spark: SparkSession,
    source_dir: str,
    k: float = 1.5,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Return the analysis table with a flag per numeric column for values outside its IQR fences."""
    homes_df = read_homes(spark, source_dir, **origin)
    return with_outlier_flags(
        homes_df, fit_fences(homes_df, get_numeric_columns(homes_df, [PARCEL]), k)
    )


def trim_outliers_iqr(
    spark: SparkSession,
    source_dir: str,
    k: float = 1.5,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Return the homes that are within the IQR fences for all `OUTLIER_MEASURES`."""
    return trim_to_fences(read_homes(spark, source_dir, **origin), OUTLIER_MEASURES, k)


def quarantine_outlier_homes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: float = 1.5,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Write the `trim_outliers_iqr` rows to ``clean`` and the outliers, with reasons, to ``quarantine``.

    Both tables are written under ``output_dir``. Returns the quarantine table.
    """
    base_dir = get_path_or_scratch(spark, output_dir)
    clean_table, quarantine_table = (
        StoredTable(spark, f"{base_dir}/{name}") for name in ("clean", "quarantine")
    )
    with scratch_scope():
        homes_df = read_homes(spark, source_dir, **origin)
        inliers_df, outliers_df = split_outliers(
            homes_df, fit_fences(homes_df, OUTLIER_MEASURES, k)
        )
        clean_table.replace(inliers_df)
        quarantine_table.replace(outliers_df)
    return quarantine_table.read()


def trim_outliers_quantile(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Return the homes after trimming the tails of log error, total value and structure value, in order."""
    return trim_tails(read_homes(spark, source_dir, **origin), TAIL_STAGES)


def split_analysis_sets(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = HOME_COLUMNS,
    seed: int = DEFAULT_SEED,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Assign the trimmed homes to exact 60% train, 20% validation and 20% test splits.

    The `TRIMMED_MEASURES` are always included in addition to the requested ``columns``.
    """
    required_columns = dict.fromkeys([*columns, *TRIMMED_MEASURES])
    homes_df = read_homes(
        spark, source_dir, [*required_columns, shuffle_digest(PARCEL, seed)], **origin
    )
    return split_by_digest(trim_tails(homes_df, TAIL_STAGES))


def standardize_analysis_sets(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Standardize numeric and boolean columns in all splits using the training mean and stddev."""
    return scale_sets(split_analysis_sets(spark, source_dir, **origin), fit_standard)


def minmax_analysis_sets(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Scale numeric and boolean columns in all splits using the training min and max."""
    return scale_sets(split_analysis_sets(spark, source_dir, **origin), fit_minmax)


def robust_analysis_sets(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Scale numeric and boolean columns in all splits using the training median and IQR."""
    return scale_sets(split_analysis_sets(spark, source_dir, **origin), fit_robust)


def one_hot_encode(
    spark: SparkSession,
    source_dir: str,
    drop_first: bool = False,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """One-hot encode all string columns, returning each home's active indicator names and indices."""
    homes_df = read_homes(spark, source_dir, [PARCEL, *HOME_TEXT_COLUMNS], **origin)
    levels = fit_category_levels(homes_df, drop_first=drop_first)
    return levels.with_hot_lists(homes_df).selectExpr(
        PARCEL,
        f"{levels.size} AS num_indicators",
        "hot_names",
        "CAST(hot_positions AS ARRAY<INT>) AS hot_positions",
    )


def one_hot_table(
    spark: SparkSession,
    source_dir: str,
    drop_first: bool = False,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Return the analysis table with a 0/1 indicator appended for each level of each string column."""
    homes_df = read_homes(spark, source_dir, **origin)
    return fit_category_levels(homes_df, drop_first=drop_first).with_indicators(
        homes_df
    )


def read_splits(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = HOME_COLUMNS,
    **origin: Unpack[AcquisitionOptions],
) -> DatasetSplits:
    """Return the `split_analysis_sets` result as separate train, validation and test DataFrames."""
    return separate_splits(split_analysis_sets(spark, source_dir, columns, **origin))


def scale_sets(
    sets: DataFrame, fit: Callable[[DataFrame, Sequence[str]], Scaler]
) -> DataFrame:
    """Scale numeric and boolean columns in all splits, fitting on the training split only."""
    return fit(separate_splits(sets).train, get_measure_columns(sets)).transform(sets)


def get_measure_columns(homes_df: DataFrame) -> list[str]:
    """Return the numeric and boolean column names, excluding the parcel key."""
    return get_numeric_columns(homes_df, exclude=[PARCEL], include_boolean=True)
